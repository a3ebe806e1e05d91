"""Repairing book codes in the ratings.

Readers type codes with spaces and hyphens, in lower case, or in the 13-digit form
that newer books carry.  Such ratings match no catalog row, so they get no title and
don't count for their book.  Each distinct code is repaired once and the repair joined
back, so a best-seller's code costs no more than any other.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cleaned_code(code: Column) -> Column:
    """The code without spaces and hyphens, a-z in upper case."""
    return F.translate(code, string.ascii_lowercase + " -", string.ascii_uppercase)


def ten_character_form(code: Column) -> Column:
    """The older form of a 13-digit code that starts with 978; null for any other text.

    It has digits 4 to 12 and a check character; the 13th digit is not checked.
    """
    digits = F.regexp_extract(code, r"\A978([0-9]{9})[0-9]\z", 1)
    weighed = sum((F.substring(digits, n, 1).try_cast("int") * n for n in range(2, 10)), F.substring(digits, 1, 1).try_cast("int"))
    check = weighed % 11
    return F.when(digits != "", F.concat(digits, F.when(check == 10, "X").otherwise(check.cast("string"))))


def repair_codes(ratings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every rating with the catalog's code for its book where one is found.

    `status` says how: exact, cleaned, isbn13, or unmatched, which keeps the code as it
    was.  Repeated catalog rows don't multiply ratings, and repaired codes stay as they
    are when repaired again.
    """
    books = catalog.select(F.col("isbn").alias("_form")).where("_form IS NOT NULL").distinct()
    plain = cleaned_code(F.col("isbn"))
    forms = F.array(
        *(
            F.struct(F.lit(n).alias("place"), F.lit(status).alias("status"), form.alias("form"))
            for n, (status, form) in enumerate(
                (("exact", F.col("isbn")), ("cleaned", plain), ("isbn13", ten_character_form(plain)))
            )
        )
    )
    repairs = (
        ratings.select("isbn")
        .where("isbn IS NOT NULL")
        .distinct()
        .select(F.col("isbn").alias("raw_isbn"), F.explode(forms).alias("_by"))
        .join(books, F.col("_by.form") == F.col("_form"))
        .groupBy("raw_isbn")
        .agg(F.min("_by").alias("_by"))
    )
    return (
        ratings.withColumnRenamed("isbn", "raw_isbn")
        .join(repairs, "raw_isbn", "left")
        .select(
            "user_id",
            "raw_isbn",
            F.coalesce("_by.form", "raw_isbn").alias("isbn"),
            F.coalesce("_by.status", F.lit("unmatched")).alias("status"),
            "book_rating",
            "rated_at",
            "received_at",
        )
    )


REPAIR_CODES_SQL = """
WITH books AS (SELECT DISTINCT isbn FROM book_catalog WHERE isbn IS NOT NULL),
plain AS (SELECT *, translate(replace(replace(isbn, ' ', ''), '-', ''),
                              'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS code FROM book_ratings),
old AS (
  SELECT *, CASE WHEN regexp_full_match(code, '978[0-9]{10}') THEN code[4:12] END AS nine FROM plain),
forms AS (
  SELECT *, list_sum(list_transform(range(1, 10), lambda i: i * TRY_CAST(nine[i] AS INTEGER))) % 11 AS rest FROM old),
found AS (
  SELECT f.*, a.isbn AS exact_isbn, b.isbn AS cleaned_isbn, c.isbn AS old_isbn
  FROM forms f LEFT JOIN books a ON a.isbn = f.isbn LEFT JOIN books b ON b.isbn = f.code
  LEFT JOIN books c ON c.isbn = f.nine || CASE WHEN f.rest = 10 THEN 'X' ELSE CAST(CAST(f.rest AS INTEGER) AS VARCHAR) END)
SELECT user_id, isbn AS raw_isbn, coalesce(exact_isbn, cleaned_isbn, old_isbn, isbn) AS isbn,
       CASE WHEN exact_isbn IS NOT NULL THEN 'exact' WHEN cleaned_isbn IS NOT NULL THEN 'cleaned'
            WHEN old_isbn IS NOT NULL THEN 'isbn13' ELSE 'unmatched' END AS status,
       book_rating, rated_at, received_at
FROM found
"""
