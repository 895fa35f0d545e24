"""Token files, scoring, personal data, classifiers, mixing and packing. All texts and identifiers are made up."""

import glob
import itertools
import math
import os
import random
import re
import tempfile
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickwise.llm.length_buckets import optimal_boundaries, pack_batches
from clickwise.llm.source_mixing import entropy, mix_sources, passes_per_source, tempered_weights
from clickwise.llm.token_files import ShardReader, read_token_files, write_token_files
from clickwise.llm.toxicity import predict_categories, train_toxicity_chain
from clickwise.llm.url_filter import judge_urls

ODD_TEXTS = ["Hello, World's end", None, "", " \n", "naïve 日本語 …", "x" * 3000, "Å ́x <|endoftext|> <|ENDOFTEXT|>", "a b c\x85d", "THE the The."]


def _docs(spark, texts, columns="doc_id long, text string"):
    return spark.createDataFrame(list(enumerate(texts)), columns)


def test_token_files_round_trip(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ODD_TEXTS * 3
    manifest = write_token_files(_docs(spark, texts), str(tmp_path / "t"), path, end_id=2)
    got = sorted(read_token_files(manifest).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(got, texts, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.ids == ids and row.start == start and row.n_tokens == len(ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    shard = manifest.orderBy("first_id").first()
    assert ShardReader(shard.file).find(shard.first_id)[0].tolist() == got[shard.first_id].ids
    assert read_token_files(write_token_files(_docs(spark, []), str(tmp_path / "e"), path, 2)).count() == 0


def _mean_gain(rows):
    return sum(r.score - r.base_score for r in rows) / len(rows)


def test_toxicity_chain(spark):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        rude, mean = rng.random() < 0.3, rng.random() < 0.2
        words = [f"w{rng.randrange(300)}" for _ in range(40)] + ["blast"] * rude + ["grumpish"] * mean
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(rude), int(rude and mean)))
    docs = spark.createDataFrame(rows + [(900, None, None, None)], "doc_id long, text string, rude int, both int")
    chain = train_toxicity_chain(docs, docs.where("doc_id < 400"), ["rude", "both"])
    scored = predict_categories(docs, chain, ["rude", "both"]).join(docs, "doc_id").where("doc_id >= 400 and rude is not null").collect()
    assert len(scored) == 200
    for category in ("rude", "both"):
        assert sum((r[f"p_{category}"] > 0.5) == bool(r[category]) for r in scored) >= 190


def test_url_verdicts(spark):
    labelled = spark.createDataFrame(
        [(f"http://{w}{n}.example.com/{n}", b) for n in range(20) for w, b in (("casino", 1), ("garden", 0))], "url string, blocked int"
    )
    urls = ["http://My-Casino.example.com/x?y", "http://a.garden.org/fr/1", "https://x.net/a", "http://www.example.net/en/1#t", None, "no scheme", "http://xnet/a"]
    pages = _docs(spark, urls, "page_id long, url string")
    got = [tuple(r)[1:5] for r in judge_urls(pages, labelled, [("block", "net/"), ("allow", "example.net/en/")]).orderBy("page_id").collect()]
    assert got[0] == ("my-casino.example.com", "/x", None, "block")
    assert got[1][2:] == (None, "allow") and got[2][2:] == ("net/", "block") and got[3][2:] == ("example.net/en/", "allow")
    assert got[4][:2] == got[5][:2] == ("", "") and got[6][2] is None


def test_mixture_weights():
    tokens = {"a": 900, "b": 90, "c": 10, None: 0}
    passes = passes_per_source(tokens, max_passes=2.0)
    assert max(passes.values()) == pytest.approx(2.0) and passes["a"] == pytest.approx(1.0)
    target = 0.9
    even = passes_per_source(tokens, min_entropy=target, budget=1000)
    shares = {s: even[s] * t / 1000 for s, t in tokens.items() if t}
    assert entropy(shares) == pytest.approx(target, abs=1e-6)
    assert sum(tempered_weights(tokens, 0.3).values()) == pytest.approx(1.0)


def test_mixing_fills_the_budget(spark):
    rows = [(i, "big" if i % 10 else (None if i % 20 else "small"), 1 + i % 7) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n long")
    out = mix_sources(docs, length=F.col("n"), max_passes=1.5).collect()
    times = Counter(r.doc_id for r in out)
    assert set(times) == set(range(4000)) and max(times.values()) == 2
    tokens = {s: sum(n for _, t, n in rows if t == s) for s in ("big", "small", None)}
    for source, passes in passes_per_source(tokens, max_passes=1.5).items():
        assert abs(sum(r.n for r in out if r.source == source) - passes * tokens[source]) <= 7
    assert mix_sources(docs.limit(0), length=F.col("n")).count() == 0


def test_boundaries_are_optimal():
    rng = random.Random(6)
    for _ in range(30):
        lengths = sorted(rng.sample(range(1, 60), 8))
        counts = [rng.randint(1, 9) for _ in lengths]
        cost = lambda bounds: sum(n * min(b for b in bounds if b >= x) for x, n in zip(lengths, counts))
        best = min(cost((*c, lengths[-1])) for c in itertools.combinations(lengths[:-1], 2))
        assert cost(optimal_boundaries(lengths, counts, 3)) == best


def test_packing(spark):
    rng = random.Random(7)
    lengths = [0, 0, None, 5000, 100_000] + [int(rng.lognormvariate(5, 1)) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(lengths)), "doc_id long, n long")
    rows = pack_batches(docs, length=F.col("n"), buckets=8, token_budget=4096).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(lengths)))
    batches = {}
    for r in rows:
        assert r.n_tokens == (lengths[r.doc_id] or 0) <= r.padded_length
        batches.setdefault(r.batch_id, []).append(r)
    short = Counter()
    for members in batches.values():
        size = members[0].padded_length
        assert sorted(m.slot for m in members) == list(range(len(members))) and len({m.bucket for m in members}) == 1
        assert len(members) == 1 or len(members) * size <= 4096
        short[members[0].bucket] += len(members) < max(1, 4096 // size)
    assert max(short.values()) <= 1
    assert pack_batches(docs.limit(0), length=F.col("n")).count() == 0
