"""List-cell decoding, name extraction, director and top-cast rules."""

from pyspark.sql import functions as F

from reelhouse.functions import nested
from reelhouse.operators import catalog
from helpers import credits, movies


def _decode(spark, cells, column="genres"):
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    decoded = nested.decode_list(F.col("c"), column)
    rows = df.select("i", decoded.alias("d"), nested.record_names(decoded).alias("n")).orderBy("i").collect()
    return [(r["d"], r["n"]) for r in rows]


def test_python_literal_cells_decode(spark):
    # Made-up list cells for the test, in Python-literal syntax.
    out = _decode(
        spark,
        [
            "[{'name': \"O'Neil\", 'profile_path': None}]",
            "[{'name': 'x: None, y'}]",
            "[{'id': 1, 'name': 'Nonesuch True False'}]",
        ],
        "cast",
    )
    assert out[0][1] == ["O'Neil"]
    assert out[0][0][0]["profile_path"] is None
    assert out[1][1] == ["x: None, y"]
    assert out[2][1] == ["Nonesuch True False"]


def test_bad_cells_give_null_and_empty_names(spark):
    # Deliberately malformed cells, made up for the test: junk, a lone record, truncation, trailing text.
    cells = ["junk", None, '{"name": "A"}', '[{"name": "A"}, {"id": 1}]', '[{"id": 9, "n', '[{"name": "A"}] tail', "[]"]
    out = _decode(spark, cells)
    assert [d is None for d, _ in out] == [True, True, True, False, True, True, False]
    assert [n for _, n in out] == [[], [], [], [], [], [], []]


def test_python_keywords_outside_quotes(spark):
    out = _decode(spark, ["[{'id': None, 'name': 'a', 'extra': True}, {'id': 2, 'name': 'b', 'x': False}]"])
    assert out[0][1] == ["a", "b"]
    assert out[0][0][0]["id"] is None and out[0][0][1]["id"] == 2


def test_whole_numbers_may_have_a_decimal_point_and_quoted_text_keeps_it(spark):
    # Made-up names that look like list syntax.
    cells = [
        """[{"id": 7.0, "name": "He said 'x': 2.0, ok"}]""",
        """[{'id': 8, 'name': "a 'b': 3.0} c"}, {'id': 9.00, 'name': None}]""",
        '[{"id": 1234567890.0, "name": "n"}, null]',
        '[{"id": "4", "name": "x\\\\xe9"}]',
    ]
    found = [[r and (r["id"], r["name"]) for r in d] for d, _ in _decode(spark, cells)]
    assert found == [[(7, "He said 'x': 2.0, ok")], [(8, "a 'b': 3.0} c"), (9, None)], [(1234567890, "n"), None], [(None, "x\\xe9")]]


def test_hex_escape(spark):
    out = _decode(spark, ["[{'name': 'caf\\xe9'}]"])
    assert out[0][1] == ["café"]


def test_first_director_and_top_cast(spark):
    c = credits(
        spark,
        [
            {"movie_id": 1, "cast": '[{"name": "A"}, {"name": "B"}, {"name": "C"}, {"name": "D"}, {"name": "E"}, {"id": 6}]',
             "crew": '[{"job": "director", "name": "lower"}, {"name": "nojob"}, {"job": "Director", "name": null}, {"job": "Director", "name": "Real One"}]'},
            {"movie_id": 2, "cast": '[{"name": "A"}, {"id": 2}]', "crew": "[]"},
            {"movie_id": 3, "cast": "junk", "crew": None},
        ],
    )
    d = {r["movie_id"]: r["director"] for r in catalog.first_director(c).collect()}
    assert d == {1: "Real One", 2: "Unknown", 3: "Unknown"}
    t = {r["movie_id"]: r["cast_names"] for r in catalog.top_cast(c).collect()}
    assert t == {1: ["A", "B", "C", "D", "E"], 2: [], 3: []}


def test_encode_then_decode_round_trip(spark):
    c = credits(spark, [{"movie_id": 1, "cast": "[{'cast_id': 3, 'name': \"Ann \\\"Q\\\" O'Hara\", 'order': 0, 'profile_path': None}]"}])
    decoded = nested.decode_list(F.col("cast"), "cast")
    row = c.select(decoded.alias("d"), nested.encode_list(decoded).alias("j")).collect()[0]
    back = spark.createDataFrame([(row["j"],)], "j string").select(nested.decode_list(F.col("j"), "cast").alias("d")).collect()[0]
    assert back["d"] == row["d"]
    assert '"profile_path"' not in row["j"] and " " not in row["j"].replace("Ann ", "").replace(" O'", "")


def test_genre_names_of_movies(spark):
    m = movies(spark, [{"id": 1, "genres": "[{'id': 18, 'name': 'Drama'}, {'id': 18, 'name': 'Drama'}]"}, {"id": 2, "genres": None}])
    out = {r["id"]: r["genre_names"] for r in catalog.genre_names(m).collect()}
    assert out == {1: ["Drama", "Drama"], 2: []}


def test_only_a_single_whole_list_decodes(spark):
    cells = [
        '[{"name":"A"}] x]', '[{"name":"A"}][{"name":"B"}]', '[{"name": None}]', '[{"id": 1.0, "name": "A [b] 2.0,"}]',
    ]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, cell string")
    out = {r["i"]: r["v"] for r in rows.select("i", nested.decode_list(F.col("cell"), "genres").alias("v")).collect()}
    assert out[0] is None and out[1] is None
    assert [r["name"] for r in out[2]] == [None]
    assert [(r["id"], r["name"]) for r in out[3]] == [(1, "A [b] 2.0,")]
