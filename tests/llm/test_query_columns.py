"""Check queries with no SQL equivalent against Python references on the sample documents."""

import re
import zlib

import numpy as np
import pandas as pd
import pytest
import xxhash

from scorecellar.llm import queries


@pytest.fixture(scope="module")
def docs(sample_dir) -> pd.DataFrame:
    return (
        pd.read_parquet(f"{sample_dir}/documents.parquet")
        .set_index("doc_id")
        .sort_index()
    )


def to_pandas_by_doc_id(df) -> pd.DataFrame:
    return df.toPandas().set_index("doc_id").sort_index()


def test_source_mixture(spark, sample_dir, docs):
    actual = to_pandas_by_doc_id(queries.source_mixture(spark, sample_dir))
    doc_sizes = docs["text"].map(lambda text: len(text.encode().split()))
    source_sizes = doc_sizes.groupby(docs["source"]).sum()
    weights = np.resize([1, 2, 3], len(source_sizes))
    low = 0.0
    high = float(doc_sizes.sum())
    for _ in range(100):
        scale = (low + high) / 2
        targets = np.minimum(scale * weights, 3 * source_sizes)
        low, high = (scale, high) if targets.sum() < doc_sizes.sum() else (low, scale)

    assert actual["size"].equals(doc_sizes) and actual["source_size"].equals(
        docs["source"].map(source_sizes)
    )
    assert np.allclose(actual["target"], docs["source"].map(targets))
    assert set(actual["taken"] / doc_sizes) <= {0, 1, 2, 3}
    target_errors = (actual["taken"].groupby(docs["source"]).sum() - targets).abs()
    assert (target_errors <= doc_sizes.groupby(docs["source"]).max() / 2).all()


def test_near_copy_groups(spark, sample_dir, docs):
    def compute_simhash(text: str) -> int:
        words = text.encode().lower().split()
        shingles = [
            b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
        ]
        hashes = np.array(
            [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
        )
        return sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )

    fingerprints = np.array(list(map(compute_simhash, docs["text"])), np.uint64)
    components = docs.index
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 4
    for _ in range(50):
        components = np.where(adjacency, components, docs.index.max()).min(axis=1)
    actual = to_pandas_by_doc_id(queries.near_copy_groups(spark, sample_dir))
    assert list(actual["fingerprint"]) == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert list(actual["component_id"]) == list(components)


def test_document_shards(spark, sample_dir, docs):
    actual = to_pandas_by_doc_id(queries.document_shards(spark, sample_dir))
    encoded = docs["text"].map(str.encode)
    assert actual["size"].equals(encoded.map(len) + 16)
    assert actual["text_crc32"].equals(encoded.map(zlib.crc32))
    assert set(actual["law"]) == {"bytes"} and actual["grown_shard"].isna().all()
    assert actual.groupby(docs["text"])["shard"].nunique().max() == 1

    shards = actual.groupby("shard")
    assert list(shards.groups) == list(range(40))
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in shards["slot"])
    max_group_size = actual["size"].groupby(docs["text"]).sum().max()
    assert (
        shards["size"].sum() - actual["size"].sum() / 40
    ).abs().max() <= max_group_size


def test_pii_surrogates(spark, sample_dir, docs):
    with pytest.warns(UserWarning, match="is not set"):
        actual = to_pandas_by_doc_id(queries.pii_surrogates(spark, sample_dir))
    assert (actual["text"] != docs["text"]).equals(actual["n_replaced"] > 0)

    texts = ("\n".join(df["text"]) for df in (docs, actual))
    emails, surrogates = (re.findall(r"[\w.]+@[\w.]+\.[a-z]+", text) for text in texts)
    pairs = set(zip(emails, surrogates, strict=True))
    assert 0 < len(pairs) == len(set(emails)) == len(set(surrogates)) and not set(
        emails
    ) & set(surrogates)
    assert not actual["n_replaced"][~docs["text"].str.contains("[0-9@=]")].any()
