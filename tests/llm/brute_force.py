"""Brute-force reference implementations of the corpus operators."""

import hashlib
from collections.abc import Iterable, Mapping, Sequence


def is_one_edit_apart(left: str, right: str) -> bool:
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted((left, right), key=len)
    is_longer_by_one = len(longer) == len(shorter) + 1
    return is_longer_by_one and any(
        longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer))
    )


def find_spelling_variants(counts: Mapping[str, int]) -> list[tuple]:
    """Find spelling variants by comparing all pairs of words.

    Return (word, preferred form, root, count, neighbour count, preferred form's count) tuples.
    """
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(neighbours[word], key=lambda w: (-counts[w], w), default=word)
        for word in counts
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbour.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in counts.items()
    ]


def sha256(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_digest(fields: Iterable[object]) -> str:
    return sha256(
        *("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields)
    )


def build_merkle_tree(
    leaves: Sequence[str],
) -> tuple[str, list[list[tuple[str, bool]]]]:
    """Build the tree bottom-up; return its root and each leaf's proof as (sibling, is_left) pairs."""
    level, height, proofs = list(leaves), 0, [[] for _ in leaves]
    while len(level) > 1:
        for position, proof in enumerate(proofs):
            sibling = position >> height ^ 1
            proof.append(
                (level[sibling] if sibling < len(level) else "", sibling % 2 == 0)
            )
        level = [sha256(*level[i : i + 2]) for i in range(0, len(level), 2)]
        height += 1
    return level[0], proofs


def build_merkle_manifest(rows: Sequence[tuple]) -> list[tuple]:
    """Build (id, leaf, position, proof, subroot, root) rows from (id, group, leaf) rows."""
    groups = sorted(
        {row[1] for row in rows}, key=lambda g: (g is not None, (g or "").encode())
    )
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, row[2])
    )
    rows_by_group = [
        [row for row in sorted_rows if row[1] == group] for group in groups
    ]
    subtrees = [
        build_merkle_tree([leaf for *_, leaf in group_rows])
        for group_rows in rows_by_group
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (doc_id, leaf, position, leaf_proofs[position] + subroot_proof, subroot, root)
        for group_rows, (subroot, leaf_proofs), subroot_proof in zip(
            rows_by_group, subtrees, subroot_proofs
        )
        for position, (doc_id, _, leaf) in enumerate(group_rows)
    ]
