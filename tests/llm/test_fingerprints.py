from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from matchform.llm import fingerprints
from tests.llm.made_up import edge_case_rows, generate_text, table


def digests(text):
    lines = {
        line.strip(" ") for line in (text or "").replace("\r", "\n").split("\n")
    } - {""}
    hashes = (xxhash.xxh64_digest(line.encode(), seed=42) for line in lines)
    return {int.from_bytes(digest, signed=True) for digest in hashes}


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


def test_sketch_decoding_recovers_exact_paragraph_diff(spark):
    rng = Random(0)
    pairs = [
        tuple(
            make_paragraphs(rng.choices(range(size), k=rng.randint(0, size)))
            for _ in "ab"
        )
        for size in [*range(1, 90), 400]
    ]
    pairs += [(None, None), ("", "a"), ("a\r\n\n  a \nb", "b\na")]
    pairs += [(make_paragraphs(range(20_000)), make_paragraphs(range(3, 20_002)))]
    pairs += [(make_paragraphs(range(2_000)), make_paragraphs(range(1_000, 4_000)))]
    docs = spark.createDataFrame(pairs, "text string, later string")
    compared = fingerprints.compare_versions(docs, ["later"])
    diffs = [row.later_changes for row in compared.select("later_changes").collect()]
    for (old, new), diff in zip(pairs, diffs, strict=True):
        old, new = digests(old), digests(new)
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
    assert diffs[-2].width == fingerprints.SKETCH_WIDTH
    assert diffs[-1].width > 1_000


def test_stored_fingerprints_can_be_compared_without_source_text(spark):
    texts = [
        make_paragraphs(range(500)),
        make_paragraphs(range(1, 502)),
        make_paragraphs(range(250)),
        "",
    ]
    stored = fingerprints.with_fingerprint(table(spark, enumerate(texts))).collect()
    assert len(stored[0].fingerprint) < 2_000
    base, similar, dissimilar, empty = (
        fingerprints.from_fingerprint(F.lit(r.fingerprint)) for r in stored
    )
    others = spark.range(1).select(
        F.explode(F.array(similar, dissimilar)).alias("other")
    )
    small_diff, large_diff = others.select(
        fingerprints.difference(base, F.col("other")), empty
    ).collect()
    assert set(small_diff[0].removed) == digests(make_paragraphs([0]))
    assert set(small_diff[0].added) == digests(make_paragraphs([500, 501]))
    assert tuple(large_diff) == (None, [])


def test_edge_case_fingerprints_match_iff_paragraph_sets_match(odd_docs, no_docs):
    actual = [
        row.fingerprint for row in fingerprints.with_fingerprint(odd_docs).collect()
    ]
    hash_sets = [frozenset(digests(text)) for _, text in edge_case_rows()]
    assert (
        len(set(actual))
        == len(set(hash_sets))
        == len(set(zip(actual, hash_sets, strict=True)))
    )
    assert fingerprints.with_fingerprint(no_docs).collect() == []


def test_compare_versions_plan_has_no_python_udf_or_shuffle(spark, tmp_path, capsys):
    table(spark, [(1, generate_text(1, 50))]).write.parquet(str(tmp_path / "docs"))
    docs = spark.read.parquet(str(tmp_path / "docs")).withColumn(
        "later", F.upper("text")
    )
    fingerprints.compare_versions(docs, ["later"]).explain()
    plan = capsys.readouterr().out
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))
