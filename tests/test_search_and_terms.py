import re
import unicodedata

from offer_lake.operators import offers as O
from offer_lake.operators import search as S
from offer_lake.operators import technologies as Tech
from offer_lake.plans.search_index import search_index, update_index
from offer_lake.sources import tables as T
from tests.helpers import body, capture, captures_df, offer
from tests.test_refresh import stored_files


def fold_words(text):
    if text is None:
        return set()
    t = "".join(c for c in unicodedata.normalize("NFKD", text.lower()) if not unicodedata.combining(c))
    return {w for w in re.split(r"[^\w]|_", t) if w}


def test_search_matches_brute_force(spark, sf001):
    caps = T.captures(spark, sf001)
    silver = O.silver_offers(caps)
    got = {(r.query, r.range, r.offer_id): (r.position, r.total) for r in S.search_offers(caps, silver).collect()}
    offers = {r.offer_id: fold_words(r.title) | fold_words(r.description) for r in silver.collect()}
    searches = {(r.query, r.range) for r in caps.select("query", "range").distinct().collect()}
    expected = {}
    for q, rng in searches:
        if not re.fullmatch(r"[0-9]+-[0-9]+", rng or ""):
            continue
        a, b = map(int, rng.split("-"))
        need = fold_words(q)
        hits = sorted(o for o, ws in offers.items() if need and need <= ws)
        for pos, o in enumerate(hits):
            if a <= pos <= min(b, a + 149):
                expected[(q, rng, o)] = (pos, len(hits))
    assert got == expected


def test_search_index_grows_by_what_changed(spark, tmp_root):
    def silver(**titles):
        return spark.createDataFrame([(k, t, None) for k, t in titles.items()], "offer_id string, title string, description string")

    searches = spark.createDataFrame([(q, "0-9") for q in ("DÉV java", "java dev  dev", "java", "?!", "none")], "query string, range string")

    def found():
        rows = search_index(spark, tmp_root, searches).collect()
        return {q: sorted(r.offer_id for r in rows if r.query == q) for q in {r.query for r in rows}}

    assert update_index(silver(a="Dev Java", b="Java", c="other"), tmp_root) == 3
    assert found() == {"DÉV java": ["a"], "java dev  dev": ["a"], "java": ["a", "b"]}
    files = stored_files(tmp_root)
    assert update_index(silver(a="Dev Java", c="other"), tmp_root) == 0 and stored_files(tmp_root) == files
    # A run that stopped before its offers were noted leaves words behind.
    left = spark.createDataFrame([("java", "c", 1, 0)], "token string, offer_id string, run int, shard int")
    left.withColumn("shard", S.F.expr("cast(pmod(xxhash64(token), 64) as int)")).write.mode("append").partitionBy("run", "shard").parquet(f"{tmp_root}/words")
    assert update_index(silver(a="Dev Rust", b="Java", c="still other", d="java dév"), tmp_root) == 3
    assert found() == {"DÉV java": ["d"], "java dev  dev": ["d"], "java": ["b", "d"]}
    assert set(files) < set(stored_files(tmp_root))


def test_search_smoke_count(spark):
    rows = [capture(1, body_text=body(*[offer(f"O{i}", description="Data ENGINEER" if i % 2 else "x") for i in range(7)]))]
    silver = O.silver_offers(captures_df(spark, rows))
    r = S.search_smoke_count(silver).first()
    assert (r.n_returned, r.total) == (2, 7)


def test_technology_matching_rules(spark):
    terms = spark.createDataFrame(
        [(1, "SQL", "technology"), (2, "Tableau", "technology"), (3, "GitLab CI/CD", "technology"),
         (4, "Power BI", "technology"), (5, "tableau de bord", "exclude"), (6, "NoSQL", "exclude")],
        "term_id bigint, term string, kind string",
    )
    rows = [capture(1, body_text=body(
        offer("A", description="Bases NoSQL et tableau de bord", intitule="Analyste"),
        offer("B", description="sql, Tableau; gitlab ci/cd", intitule="x"),
        offer("C", description="gitlab ci", intitule="Consultant POWER BI"),
        offer("D", description="mysql", competences=[{"libelle": "Maîtriser SQL"}]),
    ))]
    silver = O.silver_offers(captures_df(spark, rows))
    got = sorted(tuple(r) for r in Tech.extract_technologies(silver, terms).collect())
    assert got == [
        ("B", "GitLab CI/CD", False, True, False), ("B", "SQL", False, True, False),
        ("B", "Tableau", False, True, False), ("C", "Power BI", False, False, True),
        ("D", "SQL", True, False, False),
    ]
    cov = {r.source: r.n_offers for r in Tech.skill_source_coverage(silver, Tech.extract_technologies(silver, terms)).collect()}
    assert cov == {"skills": 1, "description": 1, "title": 1, "none": 1}


def test_large_technology_dictionary(spark):
    names = [(i, f"tool{i} c++", "technology") for i in range(3000)]
    odd = [(3000, "++", "technology"), (3001, "C++", "technology"), (3002, r"a\Eb", "technology"), (3003, None, "technology")]
    terms = spark.createDataFrame(names + odd, "term_id bigint, term string, kind string")
    rows = [capture(1, body_text=body(
        offer("A", description="Tool2999 C++", intitule="x"),
        offer("B", description=r"tool5 c, A\EB", intitule="++"),
        offer("C", description="tool7", intitule="x", competences=[{"libelle": "tool7"}, {"libelle": "c++"}, {}]),
    ))]
    found = Tech.extract_technologies(O.silver_offers(captures_df(spark, rows)), terms).collect()
    assert sorted((r.offer_id, r.term) for r in found) == [
        ("A", "C++"), ("A", "tool2999 c++"), ("B", "++"), ("B", r"a\Eb"), ("C", "C++"),
    ]
