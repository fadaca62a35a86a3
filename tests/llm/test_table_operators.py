"""Operators over whole corpora, against brute force and the reference SQL."""

from __future__ import annotations

import random
import re
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from countyrisk.llm import families, jobs, line_dedup, metric_search, packing, reference_sql, shingle_join
from countyrisk.llm.exact_dedup import DigestIndex, deduplicate
from countyrisk.llm.shingles import Slices, shingle_set
from countyrisk.operators.components import connected_components
from countyrisk.session import new_run_dir


def _documents(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
    return con


def _table(spark, rows, schema="doc_id long, text string, lang string, digest string, id string"):
    """Rows with extra columns whose names an operator might use itself."""
    return spark.createDataFrame([(*r, "en", "x", "y") for r in rows], schema)


def test_exact_duplicates_equal_the_sql(spark, tables_sf001):
    found = jobs.exact_duplicates(spark, tables_sf001)
    assert sorted(map(tuple, found.collect())) == sorted(_documents(tables_sf001).sql(reference_sql.EXACT_DUPLICATES).fetchall())


def test_digest_index_carries_over_deliveries(spark):
    path = new_run_dir(spark, "digest-index-test")
    first = _table(spark, [(5, "a b"), (4, "ab"), (7, None), (8, " \n"), (9, "c"), (9, "c"), (None, "d")])
    later = _table(spark, [(1, "a\tb"), (2, "new"), (3, "n e w")])
    answers = lambda df, i: sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["kept"]) for r in deduplicate(df, i).collect()), key=str)
    index = DigestIndex(spark, "digests_a", path, buckets=4)
    expected = [(4, 5, 2, False), (5, 5, 2, True), (7, 8, 2, False), (8, 8, 2, True), (9, 9, 2, True), (9, 9, 2, True), (None, None, 1, True)]
    assert answers(first, index) == expected
    assert answers(first, index) == expected  # a repeated run changes nothing
    again = DigestIndex(spark, "digests_b", path, buckets=4)
    assert answers(later, again) == [(1, 5, 1, False), (2, 3, 2, False), (3, 3, 2, True)]
    assert answers(later.limit(0), again) == []


def _repeats_removed(rows: list[tuple]) -> dict:
    """Plain restatement: later occurrences of three lines in a row are covered, then cut."""
    first, covered = {}, {}
    for i, text in sorted(rows):
        lines = [(n, " ".join(x.split())) for n, x in enumerate(text.split("\n")) if x.strip()]
        for k in range(len(lines) - 2):
            window = tuple(x for _, x in lines[k : k + 3])
            if first.setdefault(window, (i, k)) != (i, k):
                covered.setdefault(i, set()).update(n for n, _ in lines[k : k + 3])
    return {i: "\n".join(x for n, x in enumerate(t.split("\n")) if n not in covered.get(i, ())) for i, t in rows}


def test_repeated_passages_equal_a_plain_version(spark):
    draw = random.Random(2)
    rows = [(i, "\n".join(draw.choice(["a", "b ", "c  d", "", "e"]) for _ in range(draw.randint(0, 12)))) for i in range(120)]
    found = line_dedup.remove_repeated_passages(_table(spark, rows))
    assert found.columns == ["doc_id", "text", "lang", "digest", "id", "lines_removed"]
    assert {r["doc_id"]: r["text"] for r in found.collect()} == _repeats_removed(rows)


def test_repeated_passages_of_odd_rows(spark):
    long = "\n".join(map(str, range(50_000)))
    rows = [(1, None), (2, ""), (3, long), (4, long + "\nend"), (None, "0\n1\n2"), (5, "x\ny\nz"), (5, "x\ny\nz")]
    found = line_dedup.remove_repeated_passages(_table(spark, rows)).select("doc_id", "text").collect()
    assert sorted(map(tuple, found), key=str) == sorted([*rows[:3], (4, "end"), *rows[4:]], key=str)
    assert line_dedup.remove_repeated_passages(_table(spark, rows).limit(0)).count() == 0


def test_repeated_passages_within_lines(spark):
    # Made-up sentences of ten words each.
    said = [" ".join(f"w{i}{k}" for k in range(10)) + "." for i in range(12)]
    long = " ".join(f"v{k}" for k in range(60)) + "."
    rows = [
        (1, " ".join(said[:7])),
        (2, f"Own start.  {' '.join(said[:4])}\n{' '.join(said[4:7])} Own end.\nLast"),
        (3, f"Before. {' '.join(said[1:4])} After."),
        (4, f"{long} Next."),
        (5, f"  Other. {long}\n\nMore."),
        (6, f"{' '.join(said[:7])}"),
    ]
    found = {r["doc_id"]: (r["text"], r["lines_removed"]) for r in line_dedup.remove_repeated_passages(_table(spark, rows)).collect()}
    kept = {i: (text, 0) for i, text in rows if i in (1, 3, 4)}
    assert found == kept | {2: ("Own start.\nOwn end.\nLast", 2), 5: ("  Other.\n\nMore.", 1), 6: ("", 1)}


def _components(rows: list[tuple], width: int, percent: int) -> dict:
    sets, label = {}, {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()
        label[i] = i
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_similar_documents_equal_brute_force(spark, monkeypatch, width, percent):
    # Small groups, so that families span several of them.
    monkeypatch.setattr(families, "GROUP_SIZE", 8)
    monkeypatch.setattr(families, "BLOCK_SIZE", 16)
    draw = random.Random(width)
    rows = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, " \t ")]
    for _ in range(6):
        base = [f"w{draw.randint(0, 400)}" for _ in range(draw.randint(5, 120))]
        for _ in range(25):
            own = list(base)
            for _ in range(draw.choice([0, 1, 1, 2, 3, 8])):
                own[draw.randrange(len(own))] = f"n{draw.randint(0, 9999)}"
            rows.append((len(rows), " ".join(own[: len(own) - draw.randint(0, 4)])))
    found = shingle_join.similar_documents(_table(spark, rows), width, percent).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == _components(rows, width, percent)


def test_similar_documents_of_odd_rows(spark):
    long = " ".join(map(str, range(60_000)))
    rows = [(1, long), (2, long + " end"), (3, "a b"), (3, "a b"), (3, "other words"), (None, "a b"), (7, "other words")]
    found = shingle_join.similar_documents(_table(spark, rows)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == [(1, 1), (2, 1), (3, 3), (3, 3), (3, 3), (7, 3), (None, None)]
    assert shingle_join.similar_documents(_table(spark, rows).limit(0)).count() == 0


def test_similar_sets_share_a_slice():
    draw = np.random.default_rng(1)
    for percent in (80, 85):
        slices, pairs = Slices(percent), 0
        while pairs < 2000:
            n = int(draw.integers(1, 150))
            tokens = np.unique(draw.integers(0, 1 << 63, 2 * n).astype(np.uint64))
            cut = int(draw.integers(0, n // 6 + 1)), int(draw.integers(0, n // 6 + 1))
            a, b = tokens[draw.permutation(len(tokens))[: n + cut[0]]], tokens[cut[1] :]
            b = np.union1d(a[cut[0] :], b[: cut[1]])
            common = len(np.intersect1d(a, b))
            if 100 * common >= percent * (len(a) + len(b) - common):
                pairs += 1
                (keys_a, least_a), (keys_b, least_b) = slices.keys(np.unique(a)), slices.keys(b)
                assert len(np.intersect1d(keys_a, keys_b)) >= max(least_a, least_b) >= 1


def test_shingles_ignore_case_and_white_space():
    assert (shingle_set("One two\tTHREE four five", 4) == shingle_set(" one  TWO three\nfour five ", 4)).all()
    assert len(shingle_set("a b", 4)) == 1 and not len(shingle_set(" \n", 4))


def test_components_of_a_long_chain(spark):
    nodes = random.Random(4).sample(range(1 << 40), 300)
    links = spark.createDataFrame([*zip(nodes[:199], nodes[1:200]), *zip(nodes[200:299], nodes[201:300])], "a long, b long")
    found = connected_components(links).toPandas().groupby("component")["node"].apply(set)
    assert sorted(found, key=len) == [set(nodes[200:]), set(nodes[:200])]


def _check_packing(packed, capacity: int) -> int:
    """Sequences are gapless from 0 and within capacity; returns how many there are."""
    packed = packed.sort_values(["sequence_id", "offset"])
    ends = packed["offset"] + packed["length"]
    assert (ends <= capacity).all()
    assert (packed["offset"] == ends.groupby(packed["sequence_id"]).shift().fillna(0)).all()
    return packed["sequence_id"].nunique()


@pytest.mark.parametrize("lengths", [[1] * 900, [60] * 50 + [41] * 50, [100] * 5 + [51] * 7, list(range(1, 101)) * 6, []])
def test_packing_fills_sequences(spark, lengths):
    pieces = spark.createDataFrame([(i, 0, n, "x") for i, n in enumerate(lengths)], "doc_id long, piece int, length long, row string")
    packed = packing.pack(pieces, capacity=100).toPandas()
    assert sorted(packed["doc_id"]) == list(range(len(lengths)))
    # Two pieces of over a half never share a sequence; what fits beside none of them needs room of its own.
    large = [n for n in lengths if n > 50]
    beside = sum(100 - n for n in large if 100 - n >= min(lengths))
    needed = len(large) + max(0, sum(n for n in lengths if n <= 50) - beside) / (100 // min(lengths, default=1) * min(lengths, default=1))
    assert _check_packing(packed, 100) <= 1.03 * needed + 1


def test_packed_documents(spark, tables_sf001):
    packed = jobs.packed_sequences(spark, tables_sf001).toPandas()
    assert _check_packing(packed, 4096) <= 1.02 * packed["length"].sum() / 4096 + 1
    pieces = packed.sort_values(["doc_id", "piece"])
    before = pieces.groupby("doc_id")["length"].cumsum() - pieces["length"]
    assert (pieces["start"] == before).all() and pieces["doc_id"].nunique() == spark.read.parquet(f"{tables_sf001}/documents.parquet").count()


def test_nearest_vectors_equal_brute_force(spark, tables_sf001):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW embeddings AS SELECT * FROM read_parquet('{tables_sf001}/embeddings.parquet')")
    found = jobs.nearest_embeddings(spark, tables_sf001).select("query_id", "rank", "vec_id", "score")
    assert sorted(map(tuple, found.collect())) == sorted(con.sql(reference_sql.NEAREST_EMBEDDINGS).fetchall())


def test_nearest_vectors_of_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(metric_search, "SHARD_VECTORS", 40)
    monkeypatch.setattr(metric_search, "PAGE_VECTORS", 8)
    draw = np.random.default_rng(6)
    x = [[float(v) for v in draw.integers(-3, 4, 3)] for _ in range(150)]
    odd = [None, [], [1.0, None, 2.0], [float("nan")] * 3, [float("inf"), 0.0, 0.0], [1.0, 2.0]]
    vectors = spark.createDataFrame([(i, v, "a") for i, v in enumerate(x + odd)], "vec_id long, embedding array<double>, vector string")
    found = metric_search.nearest_vectors(vectors, F.col("vec_id") % 10 == 5, k=5, scale=2.0).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    points = np.floor(2 * np.array(x))
    scores = points @ points.T
    assert got == {q: sorted((-int(scores[q, i]), i) for i in range(150) if i != q)[:5] for q in range(5, 150, 10)}
    assert metric_search.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_pipeline_runs_and_keeps_clean_documents(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    clean = jobs.graded_documents(spark, small_tables).where("grade = 2").select("doc_id")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_tables)
        assert left.dtypes == docs.dtypes, name
        if stage is corpus_pipeline.select_quality:
            # Junk and abusive documents go here, so only the clean ones have to stay.
            assert left.join(clean, "doc_id").count() > 0.95 * docs.join(clean, "doc_id").count(), name
        else:
            assert left.count() > 0.8 * docs.count(), name
        docs = left
    packed = corpus_pipeline.run(spark, small_tables).toPandas()
    _check_packing(packed, 4096)
    assert set(packed["doc_id"]) == {r["doc_id"] for r in docs.select("doc_id").collect()}


def test_exact_copies_are_not_packed(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    # Made-up copies of one text, and a text that was empty from the start.
    text = "\n\n".join(" ".join(f"w{i}{k}" for k in range(12)) + "." for i in range(8))
    rows = [(1, text), (2, text), (3, text + "\n"), (4, "")]
    planted = spark.createDataFrame(rows, "doc_id long, text string")
    planted = planted.select(*[F.col(c) if c in planted.columns else F.lit(None).cast(t).alias(c) for c, t in docs.dtypes])
    left = planted
    for _, stage in corpus_pipeline.STAGES[2:]:
        left = stage(spark, left, small_tables)
    assert {r["doc_id"] for r in left.collect()} == {1, 4}


def test_pipeline_of_an_empty_table(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, small_tables)
    assert docs.count() == 0


def test_nothing_else_imports_this_package():
    root = Path(line_dedup.__file__).parents[1]
    others = [p for p in root.rglob("*.py") if p.parent.name != "llm"]
    assert not [p for p in others if "countyrisk.llm" in p.read_text()]
