"""Title and year keys, feed cell splitting, tags, search text and tokenisation."""

from pyspark.sql import functions as F

from reelhouse.functions import text
from reelhouse.operators import catalog, merge
from helpers import credits, feed, movies


def _col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {typ}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_title_key_strips_any_white_space(spark):
    out = _col(spark, ["\tTide\n", "  Café Noir　", "  A  B ", None], text.title_key)
    assert out == ["tide", "café noir", "a  b", None]


def test_year_of_number(spark):
    out = _col(spark, ["2019", "2019.0", " 2019 ", "I", "", None, "2019.5", "NaN", "1e3"], text.year_of_number)
    assert out == [2019, 2019, 2019, None, None, None, None, None, 1000]


def test_year_of_date(spark):
    out = _col(spark, ["2001-03-04", "2001/03/04", "", None, "2001-02-30", "2001-1-5", "01-01-2001"], text.year_of_date)
    assert out == [2001, None, None, None, None, None, None]


def test_placeholder_date(spark):
    out = _col(spark, [2019, None], text.placeholder_date, "int")
    assert out == ["2019-01-01", ""]


def test_split_genres_keeps_pieces(spark, data_dir):
    aliases = spark.read.parquet(f"{data_dir}/sf0.001/genre_aliases.parquet")
    f = feed(spark, [{"genre": "Sci-Fi, drama,,Opera"}, {"genre": None}, {"genre": ""}])
    out = {r["row_ord"]: [(g["id"], g["name"]) for g in r["genres"]] for r in merge.split_genres(f, aliases).collect()}
    assert out[1] == [(878, "Sci-Fi"), (18, "drama"), (99999, ""), (99999, "Opera")]
    assert out[2] == []
    assert out[3] == [(99999, "")]


def test_year_text_must_be_a_decimal_number(spark):
    f = feed(spark, [{"year": y} for y in ("2019", " 2019.0 ", "2019d", "2019f", "0x7E3p0", "2019.5", "I")])
    years = {r["row_ord"]: r["year"] for r in merge.year_keys(movies(spark, []), f).collect()}
    assert [years[i] for i in range(1, 8)] == [2019, 2019, None, None, None, None, None]


def test_split_cast_and_director(spark):
    f = feed(spark, [{"cast": " A One, B Two ,", "director": " A One, B Two "}, {"cast": None, "director": None}])
    cast = {r["row_ord"]: r["cast"] for r in merge.split_cast(f).collect()}
    assert [(c["cast_id"], c["order"], c["name"], c["character"], c["gender"]) for c in cast[1]] == [
        (0, 0, "A One", "", 0), (1, 1, "B Two", "", 0), (2, 2, "", "", 0)
    ]
    assert cast[2] == []
    crew = {r["row_ord"]: r["crew"] for r in merge.director_to_crew(f).collect()}
    assert [(c["name"], c["job"], c["department"]) for c in crew[1]] == [("A One, B Two", "Director", "Directing")]
    assert crew[2] == []


def test_tags_and_search_text(spark):
    m = movies(spark, [{"id": 1, "title": "Tide", "overview": None, "genres": '[{"name": "Science Fiction"}]',
                        "keywords": '[{"name": "sea"}]'}])
    c = credits(spark, [{"movie_id": 1, "cast": '[{"name": "Ann Lee"}]', "crew": "[]"}])
    row = catalog.prepare_catalog(m, c).collect()[0]
    assert row["tags"].split() == (
        ["Science", "Fiction"] * 3 + ["sea"] * 2 + ["AnnLee"] + ["Unknown"] * 2
    )
    assert row["search_corpus"] == "tide science fiction sea ann lee unknown"
    assert row["overview"] == "" and row["release_date"] == ""


def test_terms_tokenise_runs_of_word_characters(spark):
    out = _col(spark, ["J.J.Doe Jo-AnnO'Hara a_b", "Ünïcode ÉTÉ x 42"], text.terms)
    assert out == [["doe", "jo", "anno", "hara", "a_b"], ["ünïcode", "été", "42"]]
