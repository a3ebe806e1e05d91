"""Books for readers without a rating, by what readers in their country rated.

The models can't rank books for such readers.  Each country has a list of its rated
books and everyone shares a general list of all books, both in their final order.  A
reader takes as many entries from the top as could be needed: the books to recommend
plus those already seen, and entries of the general list only where the country's list
is too short.  The work grows with the readers' own rows, not with readers times books.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.similarity import blocked_join
from shelfwise.operators.splitting import ordered_positions
from shelfwise.session import cut_lineage

TOP_N = 10
#: Name of the general list; no country has an empty name.
EVERYONE = ""


def country_of(location: Column) -> Column:
    """The text after the last comma, case ignored; null if it names no country."""
    country = F.lower(F.trim(F.substring_index(location, ",", -1)))
    return F.when(~country.isin("", "n/a"), country)


def recommend_to_newcomers(
    requests: DataFrame, ratings: DataFrame, catalog: DataFrame, profiles: DataFrame, n: int = TOP_N
) -> DataFrame:
    """user_id, rank, isbn, n_country, n_all: `n` books for each requesting reader who has no explicit rating.

    Books rated by most readers of the reader's country come first, then those rated by most
    readers overall, then by code.  Books on any of the reader's rows, implicit ones included, are left out.
    """
    explicit = ratings.where("book_rating > 0")
    countries = profiles.select("user_id", country_of(F.col("location")).alias("country"))
    books = cut_lineage(catalog.select("isbn").where("isbn IS NOT NULL").distinct())
    readers = cut_lineage(
        requests.select("user_id").distinct().join(explicit.select("user_id"), "user_id", "left_anti").join(countries, "user_id", "left")
    )
    seen = cut_lineage(ratings.join(readers, "user_id", "left_semi").join(books, "isbn", "left_semi").select("user_id", "isbn").distinct())

    counts = cut_lineage(
        explicit.select("user_id", "isbn").distinct()
        .join(books, "isbn", "left_semi")
        .join(countries, "user_id", "left")
        .groupBy("isbn", "country")
        .agg(F.count("*").alias("n_country"))
    )
    totals = books.join(counts.groupBy("isbn").agg(F.sum("n_country").alias("n_all")), "isbn", "left").fillna(0, ["n_all"])
    national = counts.where("country IS NOT NULL").join(totals, "isbn").select("country", "isbn", "n_country", "n_all")
    general = totals.select(F.lit(EVERYONE).alias("country"), "isbn", F.lit(0).cast("long").alias("n_country"), "n_all")
    # One order over all lists, so that no task sorts a whole country.
    entries = cut_lineage(
        ordered_positions(national.union(general), "country", F.desc("n_country"), F.desc("n_all"), "isbn")
    )
    lists = entries.groupBy("country").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    start, size = lists.where(F.col("country") == EVERYONE).select("first", "size").first() or (1, 0)

    def top(first: Column, length: Column) -> Column:
        """Positions first, first + 1, ... of that many entries."""
        return F.when(length > 0, F.sequence(first, first + length - 1)).otherwise(F.array().cast("array<long>"))

    own = F.coalesce("size", F.lit(0))
    wanted = (
        readers.join(seen.groupBy("user_id").agg(F.count("*").alias("_seen")), "user_id", "left")
        .join(lists, "country", "left")
        .withColumn("_needed", F.coalesce("_seen", F.lit(0)) + n)
        .withColumn("_own", top(F.col("first"), F.least("_needed", own)))
        .withColumn("_shared", top(F.lit(start), F.when(own < F.col("_needed"), F.least(F.col("_needed") + own, F.lit(size)))))
        .select("user_id", F.explode(F.concat("_own", "_shared")).alias("position"))
    )
    # Every reader of a country wants the same first entries, so those keys are joined in blocks.
    offered = (
        blocked_join(wanted, entries.drop("country"), "position", "user_id", "isbn")
        .groupBy("user_id", "isbn")
        .agg(F.max("n_country").alias("n_country"), F.max("n_all").alias("n_all"))
        .join(seen, ["user_id", "isbn"], "left_anti")
    )
    order = Window.partitionBy("user_id").orderBy(F.desc("n_country"), F.desc("n_all"), "isbn")
    return (
        offered.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= n)
        .select("user_id", "rank", "isbn", "n_country", "n_all")
    )


RECOMMEND_TO_NEWCOMERS_SQL = """
WITH places AS (
  SELECT user_id, CASE WHEN c NOT IN ('', 'n/a') THEN c END AS country
  FROM (SELECT user_id, lower(trim(string_split(location, ',')[-1])) AS c FROM reader_profiles)),
readers AS (
  SELECT DISTINCT s.user_id, p.country FROM score_requests s LEFT JOIN places p ON p.user_id = s.user_id
  WHERE s.user_id NOT IN (SELECT user_id FROM book_ratings WHERE book_rating > 0)),
rated AS (
  SELECT DISTINCT r.user_id, r.isbn, p.country FROM book_ratings r LEFT JOIN places p ON p.user_id = r.user_id
  WHERE r.book_rating > 0),
national AS (SELECT isbn, country, count(*) AS n FROM rated GROUP BY isbn, country),
overall AS (SELECT isbn, count(*) AS n FROM rated GROUP BY isbn),
books AS (SELECT DISTINCT isbn FROM book_catalog WHERE isbn IS NOT NULL),
offered AS (
  SELECT u.user_id, b.isbn, coalesce(c.n, 0) AS n_country, coalesce(o.n, 0) AS n_all
  FROM readers u CROSS JOIN books b
  LEFT JOIN national c ON c.isbn = b.isbn AND c.country = u.country
  LEFT JOIN overall o ON o.isbn = b.isbn
  WHERE NOT EXISTS (SELECT 1 FROM book_ratings r WHERE r.user_id = u.user_id AND r.isbn = b.isbn))
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY n_country DESC, n_all DESC, isbn) AS INTEGER) AS rank,
       isbn, n_country, n_all
FROM offered QUALIFY rank <= 10
"""
