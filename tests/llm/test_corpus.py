"""Shards, source mixtures and the whole pipeline."""

import os
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS, documents, empty, prose
from wattcast.llm.sharding import assign_shards, write_shards
from wattcast.llm.source_mixing import mix_sources, repeat_by_source
from wattcast.llm.tables import stored_tables
from wattcast.session import ensure_checkpoint_dir


def test_shards_are_even_gapless_and_keep_equal_texts_together(spark):
    texts = [prose(i % 300, 20 + i % 50) for i in range(900)] + [prose(7, 30)] * 400 + ODD_TEXTS
    found = assign_shards(documents(spark, texts), shards=6).collect()
    assert sorted(r.doc_id for r in found) == list(range(len(texts)))
    slots, sizes, homes = defaultdict(list), Counter(), defaultdict(set)
    for r in found:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        sizes[r.shard] += r["size"]
        homes[data].add(r.shard)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert set(sizes) == set(range(6)) and max(sizes.values()) < 1.05 * sum(sizes.values()) / 6
    assert sum(len(h) > 1 for h in homes.values()) <= 6


def test_written_shards_hold_all_rows(spark, tmp_path):
    docs = documents(spark, [prose(i, 30) for i in range(60)] + ODD_TEXTS)
    write_shards(docs, str(tmp_path / "shards"), shards=4)
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert read.select("shard").distinct().count() == 4
    assert sorted(map(str, read.select(docs.columns).collect())) == sorted(map(str, docs.collect()))
    named = docs.withColumnRenamed("source", "shard")
    write_shards(named, str(tmp_path / "named"), shards=4)
    read = spark.read.parquet(str(tmp_path / "named"))
    assert read.select("document_shard").distinct().count() == 4
    assert sorted(map(str, read.select(named.columns).collect())) == sorted(map(str, named.collect()))


def test_mixture_keeps_every_document_and_limits_repeats(spark):
    sources = ["big"] * 300 + ["mid"] * 60 + ["small"] * 20 + [None] * 20 + ["blank"] * len(ODD_TEXTS)
    texts = [prose(i, 50) for i in range(400)] + ODD_TEXTS
    docs = documents(spark, texts, sources=sources)
    found = mix_sources(docs, most_repeats=3.0, block_tokens=5000).collect()
    copies = Counter(r.doc_id for r in found)
    assert set(copies) == set(range(len(texts)))
    assert all(copies[i] == 1 for i in range(300))
    assert max(copies.values()) <= 4
    once, mixed = Counter(), Counter()
    for r in found:
        once[r.source] += r.tokens if r.epoch == 0 else 0
        mixed[r.source] += r.tokens
    assert 1.5 < mixed["small"] / once["small"] < 3.3
    slots = defaultdict(list)
    for r in found:
        slots[r.block].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    repeated = repeat_by_source(docs, most_repeats=3.0)
    assert repeated.columns == docs.columns
    assert Counter(r.doc_id for r in repeated.collect()) == copies


def test_a_target_entropy_evens_sources_out(spark):
    sources = ["big"] * 90 + ["small"] * 10
    docs = documents(spark, ["word " * 50] * 100, sources=sources)
    tokens = Counter()
    for r in mix_sources(docs, most_repeats=None, entropy=0.6).collect():
        tokens[r.source] += r.tokens
    share = tokens["small"] / sum(tokens.values())
    assert share == pytest.approx(0.292, abs=0.02)  # the share whose entropy is 0.6 nats


def test_texts_without_spaces_count_as_long_as_they_are(spark):
    docs = documents(spark, ["河水流过古老的石头房子" * 20] * 30 + ["a river runs past old houses " * 20] * 30, sources=["zh"] * 30 + ["en"] * 30)
    assert max(Counter(r.doc_id for r in mix_sources(docs, most_repeats=10.0).collect()).values()) <= 6


@pytest.mark.parametrize("operator", [assign_shards, mix_sources, repeat_by_source])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(empty(spark)).count() == 0


def test_every_stage_keeps_clean_documents_and_their_columns(spark):
    clean = [prose(i, 60) for i in range(60)]
    # Made-up credential.
    texts = clean + [clean[0], clean[1] + " more", "password=abcdefghijkl0123 " + prose(99, 40), None, "", "..."]
    docs = documents(spark, texts)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, "")
        assert after.schema.names == docs.schema.names
        docs = spark.createDataFrame(after.collect(), after.schema)
        kept[name] = {r.doc_id for r in docs.collect()}
    assert kept["language"] == set(range(63))
    assert kept["near_duplicates"] == kept["secrets"] == kept["mixing"] == set(range(60)) | {62}
    assert not docs.where("text like '%abcdefghijkl0123%'").count()
    tokens = corpus_pipeline.STAGES[-1][1](spark, docs, "")
    assert tokens.count() == docs.count() and tokens.where("n_tokens = 0").count() == 0


def test_a_run_leaves_only_what_its_result_reads(spark, tmp_path):
    documents(spark, [prose(i, 60) for i in range(30)]).write.parquet(str(tmp_path / "documents.parquet"))
    scratch = ensure_checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(scratch))
    with stored_tables() as last_step:
        tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.count() == 30
    left = set(os.listdir(scratch)) - before - {os.path.basename(path) for path in last_step}
    assert [name.split("-")[0] for name in left] == ["mixing"]


def test_stages_take_empty_tables(spark):
    docs = empty(spark)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
