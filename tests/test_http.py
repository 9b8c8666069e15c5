from pyspark.sql import functions as F

from offer_lake.functions import http as H

# Header arrays below are made up for the tests; the token is not real.
HEADERS = [
    {"name": "Content-Range", "value": "offres 0-149/496"},
    {"name": "content-range", "value": "0-1"},
    {"name": "accept-range", "value": " 150 "},
    {"name": "x-ratelimit-remaining-clientidlimiter", "value": "9.5"},
]


def test_header_lookup_first_match_any_case(spark):
    df = spark.createDataFrame([(HEADERS,)], "h array<struct<name:string,value:string>>")
    row = df.select(
        H.header("h", "CONTENT-RANGE").alias("cr"),
        H.to_int(H.header("h", "accept-range")).alias("limit"),
        H.to_int(H.header("h", "x-ratelimit-remaining-clientidlimiter")).alias("rem"),
        H.header("h", "missing").alias("none"),
    ).first()
    assert row.cr == "offres 0-149/496"
    assert row.limit == 150
    assert row.rem is None
    assert row.none is None


def test_content_range_parts(spark):
    df = spark.createDataFrame([("offres 0-149/496",), ("0-100",), ("bad",), (None,)], "cr string")
    rows = df.select(*[H.content_range_part(F.col("cr"), i).alias(f"p{i}") for i in (1, 2, 3)]).collect()
    assert [tuple(r) for r in rows] == [(0, 149, 496), (0, 100, None), (None, None, None), (None, None, None)]


def test_url_params_first_value_and_decoding(spark):
    urls = [
        ("https://x/search?motsCles=data%20engineer&range=0-149&range=150-299&flag",),
        ("https://x/search",),
        ("https://x/search?q=a b&motCles=ing%C3%A9nieur",),
    ]
    df = spark.createDataFrame(urls, "url string")
    got = [r.p for r in df.select(H.url_params("url").alias("p")).collect()]
    assert got[0] == {"motsCles": "data engineer", "range": "0-149", "flag": ""}
    assert got[1] == {}
    assert got[2] == {"q": "a b", "motCles": "ingénieur"}


def test_without_authorization_any_case(spark):
    # Made-up request headers with a fake bearer token.
    hdrs = [{"name": "AUTHORIZATION", "value": "Bearer abc"}, {"name": "Accept", "value": "json"},
            {"name": "authorization", "value": "Bearer def"}, {"name": "Accept", "value": "xml"}]
    df = spark.createDataFrame([(hdrs,)], "h array<struct<name:string,value:string>>")
    m = df.select(H.first_value_map(H.without_header("h", "Authorization")).alias("m")).first().m
    assert m == {"Accept": "json"}


def test_plus_signs_in_parameters_stay(spark):
    df = spark.createDataFrame([("https://api.example/search?motsCles=C++&q=a%20b",)], "url string")
    assert df.select(H.url_params("url").alias("p")).first().p == {"motsCles": "C++", "q": "a b"}
