"""Finding the book that a code with one typing error stands for.

Two codes are one error apart when a character was left out, added or replaced, or two
neighbours were swapped.  Comparing every typed code with every book would take a cross join.
Instead both sides list what they look like with one character missing, and such forms meet in
an equi-join.  A form is marked by what it stands for, so whatever meets is one error apart and
needs no further comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _places(code: Column, last: int = 0) -> Column:
    """1 to the code's length less `last`; no places in a shorter code."""
    return F.filter(F.sequence(F.lit(0), F.greatest(F.length(code) - last, F.lit(0))), lambda n: n > 0)


def _without(code: Column, n: Column) -> Column:
    return F.concat(F.substring(code, F.lit(1), n - 1), F.substring(code, n + 1, F.length(code)))


def _swapped(code: Column, n: Column) -> Column:
    return F.concat(F.substring(code, F.lit(1), n - 1), F.substring(code, n + 1, F.lit(1)), F.substring(code, n, F.lit(1)), F.substring(code, n + 2, F.length(code)))


def _forms(*forms: tuple[int, str, Column]) -> Column:
    """All forms as an array of (errors, form); the second part says how a form is to be read."""
    listed = [F.transform(values, lambda v: F.struct(F.lit(errors).alias("errors"), F.concat(F.lit(kind), v).alias("form"))) for errors, kind, values in forms]
    return F.array_distinct(F.concat(*listed))


def match_codes(codes: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each different `typed` code with errors, n_matches and isbn.

    `errors` is 0 if the code is a book's, 1 if it is one error away from any, else null.
    `n_matches` counts the books with so many errors, and `isbn` is the match if there is
    exactly one.  Case and white space count, and repeated books do so once.
    """
    typed, isbn = F.col("typed"), F.col("isbn")
    gap = lambda code: F.transform(_places(code), lambda n: F.concat(n.cast("string"), F.lit(":"), _without(code, n)))
    shorter = lambda code: F.transform(_places(code), lambda n: _without(code, n))
    swapped = F.transform(_places(typed, 1), lambda n: _swapped(typed, n))
    # A book's form reads: the code itself (=), lacking a character somewhere (-), or in a given place (?).
    books = catalog.select("isbn").where("isbn IS NOT NULL").distinct()
    books = books.select("isbn", F.explode(_forms((0, "=", F.array(isbn)), (0, "-", shorter(isbn)), (0, "?", gap(isbn)))).alias("f"))
    asked = codes.select("typed").where("typed IS NOT NULL").distinct()
    own = _forms((0, "=", F.array(typed)), (1, "-", F.array(typed)), (1, "=", shorter(typed)), (1, "=", swapped), (1, "?", gap(typed)))
    asked = asked.select("typed", F.explode(own).alias("f"))
    found = (
        asked.select("typed", "f.errors", "f.form")
        .join(books.select("isbn", F.col("f.form").alias("form")), "form")
        .groupBy("typed", "isbn")
        .agg(F.min("errors").alias("errors"))
        .groupBy("typed", "errors")
        .agg(F.count("*").alias("n"), F.min("isbn").alias("isbn"))
        .groupBy("typed")
        .agg(F.min(F.struct("errors", "n", "isbn")).alias("best"))
    )
    return codes.select("typed").distinct().join(found, "typed", "left").select(
        "typed", "best.errors", F.coalesce("best.n", F.lit(0)).cast("long").alias("n_matches"), F.when(F.col("best.n") == 1, F.col("best.isbn")).alias("isbn")
    )
