"""Tests for the Merkle manifest and its witnesses (inclusion proofs)."""

import pytest
from pyspark.sql import functions as F

from scorecellar.llm.manifest import (
    MerkleTreeBuilder,
    build_manifest,
    verify_rows,
    with_witnesses,
)
from scorecellar.runtime import create_local_frame, pin
from tests.llm.brute_force import (
    leaf_digest,
    build_merkle_manifest,
    build_merkle_tree,
    sha256,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    create_documents_df,
    with_conflicting_columns,
)

MANIFEST_FIELDS = ["doc_id", "text", "lang", "source"]


def path_of(witness) -> list[tuple[str, bool]]:
    return [(step["sibling"].hex(), step["on_left"]) for step in witness]


def assert_manifest(entries, rows) -> None:
    actual = [
        (
            row.doc_id,
            row.leaf,
            row.position,
            path_of(row.witness),
            row.subroot,
            row.root,
        )
        for row in entries.collect()
    ]
    assert sorted(actual, key=repr) == sorted(build_merkle_manifest(rows), key=repr)


def test_incremental_tree_matches_level_by_level_build():
    for size in range(1, 65):
        leaves = [sha256(str(n)) for n in range(size)]
        builder = MerkleTreeBuilder(6)
        for leaf in leaves:
            builder.append(leaf)
        root, witnesses = builder.close()
        assert (root, list(map(path_of, witnesses.to_pylist()))) == build_merkle_tree(
            leaves
        )


def test_three_leaf_tree_matches_hand_computed_hashes(spark):
    a, b, c = (sha256(f"1:{n}2:é2:en-") for n in (1, 2, 3))
    docs = create_documents_df(spark, [(n, "é", "en", None) for n in (3, 1, 2)])
    last_entry = (
        build_manifest(docs, MANIFEST_FIELDS, by="lang").where("doc_id = 3").first()
    )
    assert last_entry.root == last_entry.subroot == sha256(sha256(a, b), sha256(c))
    assert path_of(last_entry.witness) == [("", False), (sha256(a, b), True)]


def test_multilevel_block_build_matches_reference_trees(spark, as_if_large):
    group_sizes = {"hot": 37, None: 16, "": 5, "Z": 4, "é": 1, "\uffff": 2, "😀": 17}
    rows = [
        (-n, lang, sha256(f"{n}{lang}"))
        for lang, size in group_sizes.items()
        for n in range(size)
    ]
    leaves = create_local_frame(spark, rows, "doc_id long, lang string, leaf string")
    entries = pin(
        with_witnesses(with_conflicting_columns(leaves), by="lang", block_height=2)
    )
    assert_manifest(entries, rows)
    assert_columns_preserved(entries)


def test_only_unchanged_rows_verify_even_against_a_forged_manifest(spark):
    docs = create_documents_df(
        spark, [(n, f"text {n}", "de" if n % 3 else "en") for n in range(12)]
    )
    manifest = pin(build_manifest(docs, MANIFEST_FIELDS, by="lang"))
    # Simulate tampering: a changed text, a changed language and a new row.
    tampered_docs = create_documents_df(
        spark, [(0, "text 0"), (0, "text 0"), (3, "x"), (4, "text 4"), (99, "")]
    )
    forged = build_manifest(tampered_docs, MANIFEST_FIELDS, by="lang").where(
        F.col("doc_id") > 0
    )
    results = verify_rows(
        tampered_docs, MANIFEST_FIELDS, manifest.union(forged), manifest.first().root
    )
    assert sorted(results.collect()) == [
        (0, True),
        (0, True),
        (3, False),
        (4, False),
        (99, False),
    ]


def test_edge_case_rows_and_empty_table(odd_docs, no_docs):
    rows = [(row[0], row[2], leaf_digest(row)) for row in EDGE_CASE_ROWS]
    assert_manifest(build_manifest(odd_docs, MANIFEST_FIELDS, by="lang"), rows)
    assert build_manifest(no_docs, MANIFEST_FIELDS, by="lang").isEmpty()
    with pytest.raises(ValueError, match="two leaves"):
        with_witnesses(no_docs, by="lang", block_height=0)
