"""Hand-checked cases: cleaning rules, a small rating matrix, CSV edge cases."""

import io
import zipfile

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import cleaning, knn, similarity
from shelfwise.sources import dumps

RATING_SCHEMA = "user_id bigint, isbn string, book_rating int"


def test_cleaning_rules(spark):
    catalog = spark.createDataFrame(
        [("A", "Alpha"), ("B", "Beta"), ("C1", "Gamma"), ("C2", "Gamma"), ("D", "Delta")], "isbn string, book_title string"
    )
    ratings = spark.createDataFrame(
        [
            (1, "A", 8), (1, "B", 6), (1, "C1", 7), (1, "C2", 9),
            (2, "A", 5), (2, "X", 4), (2, "X", 6), (2, "B", 0),
            (3, "B", 10), (4, "A", 3), (4, "D", 2),
        ],
        RATING_SCHEMA,
    )
    explicit = cleaning.explicit_ratings(ratings)
    assert explicit.count() == 10
    unambiguous = cleaning.drop_ambiguous_titles(cleaning.attach_titles(explicit, catalog))
    assert unambiguous.count() == 8
    curated = cleaning.curate(ratings, catalog, user_threshold=1, item_threshold=1)
    got = sorted((r.user_id, r.isbn, r.book_rating) for r in curated.collect())
    assert got == [(1, "A", 8), (1, "B", 6), (2, "A", 5), (2, "X", 4), (2, "X", 6), (4, "A", 3)]
    triples = {(r.user_id, r.isbn): r.rating for r in cleaning.rating_triples(curated).collect()}
    assert triples[(2, "X")] == 5.0


def test_mark_duplicates_groups_null_titles(spark):
    titled = spark.createDataFrame(
        [(1, "a", 5, None), (1, "b", 6, None), (1, "c", 7, "T"), (2, "d", 7, "T")],
        "user_id bigint, isbn string, book_rating int, book_title string",
    )
    flags = {r.isbn: r.is_dup for r in cleaning.mark_duplicate_titles(titled).collect()}
    assert flags == {"a": True, "b": True, "c": False, "d": False}
    kept = {r.isbn for r in cleaning.drop_ambiguous_titles(titled).collect()}
    assert kept == {"a", "b", "c", "d"}


MATRIX = {
    1: {"A": 8, "B": 6, "C": 2},
    2: {"A": 9, "B": 8, "C": 3, "D": 7},
    3: {"A": 4, "B": 3, "C": 9, "D": 2},
    4: {"B": 10, "C": 5, "D": 10},
    5: {"E": 6},
}


@pytest.fixture(scope="module")
def matrix(spark):
    rows = [(u, i, float(r)) for u, items in MATRIX.items() for i, r in items.items()]
    return spark.createDataFrame(rows, "user_id bigint, isbn string, rating double")


PAIRS = {
    ("A", "B"): (3, 0.996432, 0.333333, 0.976221, 0.015248),
    ("A", "C"): (3, 0.642170, 0.030000, -0.948421, -0.019018),
    ("A", "D"): (2, 0.990227, 0.200000, 1.000000, 0.007493),
    ("B", "C"): (4, 0.716526, 0.037736, -0.549907, -0.018915),
    ("B", "D"): (3, 0.995741, 0.600000, 0.995082, 0.019104),
    ("C", "D"): (3, 0.670958, 0.032258, -0.755929, -0.015638),
}


@pytest.mark.parametrize("m_index,measure", list(enumerate(similarity.MEASURES)))
def test_item_similarities(spark, matrix, m_index, measure):
    table = similarity.similarity_table(matrix, measure).collect()
    got = {(r.isbn, r.isbn2): (r.support, r.sim) for r in table}
    assert set(got) == set(PAIRS)
    for pair, expected in PAIRS.items():
        assert got[pair][0] == expected[0]
        assert got[pair][1] == pytest.approx(expected[1 + m_index], abs=1e-6)


def test_baselines(spark, matrix):
    rows = similarity.baseline_table(matrix).collect()
    got = {(r.side, r.id): r.bias for r in rows}
    users = [-0.133575, 0.127810, -0.345874, 0.377154, -0.007619]
    items = [0.227049, 0.174368, -0.397061, 0.033916, -0.011429]
    for u, b in enumerate(users, start=1):
        assert got[("user", str(u))] == pytest.approx(b, abs=1e-6)
    for i, b in zip("ABCDE", items):
        assert got[("item", i)] == pytest.approx(b, abs=1e-6)


PREDICTIONS = [
    # user, item, measure, user_based, k, actual_k, basic, means (clipped), basic impossible, means impossible
    (4, "A", "cosine", False, 40, 3, 8.778600, 9.674110, False, False),
    (4, "A", "cosine", False, 1, 1, 10.0, 10.0, False, False),
    (4, "A", "msd", False, 40, 3, 9.733728, 10.0, False, False),
    (4, "A", "pearson", False, 40, 2, 10.0, 10.0, False, False),
    (1, "D", "cosine", False, 40, 3, 5.735266, 5.730488, False, False),
    (1, "D", "pearson_baseline", False, 40, 2, 6.563450, 6.076352, False, False),
    (1, "D", "cosine", True, 40, 3, 6.898074, 5.439553, False, False),
    (1, "D", "pearson", True, 40, 2, 8.511850, 6.297262, False, False),
    (5, "A", "cosine", False, 40, 0, 6.133333, 7.0, True, False),
    (9, "A", "cosine", False, 40, 0, 6.133333, 6.133333, True, True),
]


@pytest.mark.parametrize("case", PREDICTIONS)
def test_predictions(spark, matrix, case):
    user, item, measure, user_based, k, actual_k, basic, means, basic_imp, means_imp = case
    model = knn.fit(matrix, measure, user_based)
    target = spark.createDataFrame([(user, item, None)], "user_id bigint, isbn string, rating double")
    row = knn.score(model, target, k=k).first()
    assert row.actual_k == actual_k
    assert row.basic_estimate == pytest.approx(basic, abs=1e-6)
    assert row.means_estimate == pytest.approx(means, abs=1e-6)
    assert row.basic_impossible == basic_imp
    assert row.means_impossible == means_imp


def test_item_axis_equals_user_axis_on_transpose(spark, matrix):
    transposed = matrix.select(
        F.col("isbn").alias("_u"), F.col("user_id").cast("string").alias("_i"), "rating"
    )
    # Swap the roles: books become "readers" and readers become "books".
    swapped = transposed.select(
        F.xxhash64("_u").alias("user_id"), F.col("_i").alias("isbn"), "rating"
    )
    names = {r.h: r.u for r in transposed.select(F.xxhash64("_u").alias("h"), F.col("_u").alias("u")).distinct().collect()}
    item_based = {
        (r.isbn, r.isbn2): r.sim for r in similarity.similarity_table(matrix, "cosine", False).collect()
    }
    user_based = {
        tuple(sorted((names[r.user_id], names[r.user_id2]))): r.sim
        for r in similarity.similarity_table(swapped, "cosine", True).collect()
    }
    assert set(item_based) == set(user_based)
    for pair, sim in item_based.items():
        assert user_based[pair] == pytest.approx(sim, abs=1e-12)


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text.encode("iso-8859-1"))
    return buf.getvalue()


def test_dump_csv_edge_cases(spark):
    # Made-up dump lines covering the dialect's edge cases.
    ratings = '"User-ID";"ISBN";"Book-Rating"\n"1";"001";"5"\n"2";"00X";"7";"extra"\n"3";"003"\n\n"4";"00X";"0"\n'
    books = (
        '"ISBN";"Book-Title";"Book-Author"\n"001";"Café; noir";"x"\n"00X";"Long";"x";"extra"\n'
        '"004";"Say ""hi""";"x"\n"006"\n"003";"NA";"x"\n"007";"A Novel\\";"cont.";"x"\r\n"008";"";"x"\n'
    )
    users = '"User-ID";"Location";"Age"\n"1";"a, b";"30"\n"2";"";NULL\n"3";"c";"x";"y"\n'
    archives = spark.createDataFrame(
        [("a.zip", _zip({"book-ratings.csv": ratings, "books.csv": books, "users.csv": users, "notes.txt": "n"}))],
        "path string, content binary",
    )
    lines = dumps.unpack_archives(archives)
    assert lines.filter(F.col("member") == "notes.txt").count() == 0
    r = {x.line_no: (x.user_id, x.isbn, x.book_rating) for x in dumps.parse_ratings(lines).collect()}
    assert r == {2: (1, "001", 5), 4: (3, "003", None), 6: (4, "00X", 0)}
    b = {x.isbn: x.book_title for x in dumps.parse_catalog(lines).collect()}
    assert b == {
        "001": "Café; noir",
        "00X": "Long",
        "004": 'Say "hi"',
        "006": None,
        "003": "NA",
        "007": "A Novel\\",
        "008": None,
    }
    p = {x.user_id: (x.location, x.age) for x in dumps.parse_profiles(lines).collect()}
    assert p == {1: ("a, b", 30), 2: (None, None)}
    q = {(x.member, x.line_no, x.n_fields) for x in dumps.quarantine(lines).collect()}
    assert q == {("book-ratings.csv", 3, 4), ("users.csv", 4, 4)}
    summary = {(x.member): (x.lines, x.loaded, x.quarantined) for x in dumps.member_summary(lines).collect()}
    assert summary == {"book-ratings.csv": (4, 3, 1), "books.csv": (7, 7, 0), "users.csv": (3, 2, 1)}


def test_damaged_archive_fails(spark):
    archives = spark.createDataFrame([("bad.zip", b"PK\x03\x04 not really a zip")], "path string, content binary")
    with pytest.raises(Exception):
        dumps.unpack_archives(archives).collect()


def test_estimators_match_the_operators(spark, matrix):
    from shelfwise.operators.estimators import BiasedFactors, KnnBasic, KnnMeans

    target = spark.createDataFrame([(4, "A", None), (9, "A", None)], "user_id bigint, isbn string, rating double")
    means = {r.user_id: (r.estimate, r.was_impossible) for r in KnnMeans().fit(matrix).transform(target).collect()}
    basic = {r.user_id: (r.estimate, r.was_impossible) for r in KnnBasic().fit(matrix).transform(target).collect()}
    assert means[4][0] == pytest.approx(9.674110, abs=1e-6) and not means[4][1]
    assert basic[4][0] == pytest.approx(8.778600, abs=1e-6)
    assert means[9] == (pytest.approx(6.133333, abs=1e-6), True)
    user_means = KnnMeans(similarity="pearson", user_based=True).fit(matrix)
    one = spark.createDataFrame([(1, "D", None)], "user_id bigint, isbn string, rating double")
    assert user_means.transform(one).first().estimate == pytest.approx(6.297262, abs=1e-6)
    factored = BiasedFactors(rank=2, max_iter=3).fit(matrix).transform(target).collect()
    assert len(factored) == 2 and all(1 <= r.estimate <= 10 and not r.was_impossible for r in factored)


def test_plain_csv_readers(spark, tmp_path):
    # Made-up plain dump files, Latin-1 encoded, as they would land unzipped.
    (tmp_path / "book-ratings.csv").write_bytes('"User-ID";"ISBN";"Book-Rating"\n"1";"001";"5"\n"2";"00X"\n'.encode("iso-8859-1"))
    (tmp_path / "books.csv").write_bytes('"ISBN";"Book-Title"\n"001";"Café"\n'.encode("iso-8859-1"))
    (tmp_path / "users.csv").write_bytes('"User-ID";"Location";"Age"\n"1";"x";NULL\n'.encode("iso-8859-1"))
    ratings = {(r.user_id, r.isbn, r.book_rating) for r in dumps.read_ratings(spark, str(tmp_path / "book-ratings.csv")).collect()}
    assert ratings == {(1, "001", 5), (2, "00X", None)}
    assert dumps.read_items(spark, str(tmp_path / "books.csv")).first().book_title == "Café"
    assert dumps.read_users(spark, str(tmp_path / "users.csv")).first().age is None
