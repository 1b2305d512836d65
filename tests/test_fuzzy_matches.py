from __future__ import annotations

import random
import re
import string
import unicodedata
from itertools import combinations

import pytest

from dunlake.identity.fuzzy import customer_fuzzy_matches
from dunlake.operators.similarity import candidate_buckets, similar_pairs
from dunlake.sources.records import from_records
from tests.support import assert_rows_equal, open_duckdb, write_extracts


def char_trigrams(text: str) -> set[str]:
    return {text[start : start + 3] for start in range(len(text) - 2)}


def brute_force_matches(owner_text_pairs, threshold: float) -> dict[tuple, float]:
    """Return the highest trigram Jaccard similarity for each pair of owners that meets the threshold."""
    best_scores = {}
    for (left_id, left_trigrams), (right_id, right_trigrams) in combinations(
        [(owner_id, char_trigrams(text)) for owner_id, text in owner_text_pairs], 2
    ):
        overlap = len(left_trigrams & right_trigrams)
        if (
            left_id != right_id
            and overlap
            and (
                similarity := overlap
                / (len(left_trigrams) + len(right_trigrams) - overlap)
            )
            >= threshold
        ):
            pair = min(left_id, right_id), max(left_id, right_id)
            best_scores[pair] = max(similarity, best_scores.get(pair, 0))
    return best_scores


def make_texts_without_owners(spark, texts):
    return from_records(
        spark,
        [(*row, None) for row in enumerate(texts)],
        "text_id long, text string, owner long",
    )


def assert_high_recall(actual: dict, expected: dict) -> None:
    assert actual.items() <= expected.items()
    assert len(actual) >= 0.97 * len(expected)


@pytest.mark.parametrize("source", ["portfolio", "awkward", "empty"])
def test_fuzzy_matches_have_high_recall_against_brute_force(spark, request, source):
    def normalize_text(text):
        unaccented = "".join(
            c
            for c in unicodedata.normalize("NFD", text)
            if not unicodedata.combining(c)
        )
        return re.sub("[^A-Z0-9]+", " ", unaccented.upper()).strip()

    folder = request.getfixturevalue(source)
    rows = (
        open_duckdb(folder)
        .sql("SELECT customer_id, nombre || ' ' || direccion FROM clientes")
        .fetchall()
    )
    expected = brute_force_matches(
        [
            (customer_id, normalize_text(text))
            for customer_id, text in rows
            if None not in (customer_id, text)
        ],
        0.8,
    )

    matches = customer_fuzzy_matches(spark, folder).collect()
    assert len(matches) == len({row[:2] for row in matches})
    assert_high_recall({row[:2]: row.similarity for row in matches}, expected)


def test_compares_full_texts_and_skips_texts_shorter_than_a_trigram(spark, tmp_path):
    # Synthetic names and addresses.
    rng = random.Random(9)
    prefix, suffix_a, suffix_b = (
        "".join(rng.choices(string.ascii_uppercase, k=3000)) for _ in range(3)
    )
    records = [
        (1, "Ñandú Pérez", "Av. Sol 12"),
        (2, "Ñandu  PEREZ", "av sol, 12"),
        (3, "Ana", prefix + suffix_a),
        (4, "Ana", prefix + suffix_b),
        (5, "A", ""),
        (6, "A", ""),
        (7, "Ñandú Pérez", None),
    ]
    clientes = [
        (customer_id, None, name, None, address, None)
        for customer_id, name, address in records
    ]
    source = write_extracts(tmp_path, clientes=clientes)
    assert_rows_equal(customer_fuzzy_matches(spark, source), [(1, 2, 1.0)])


@pytest.mark.parametrize("threshold", [0.6, 0.8])
def test_oversized_buckets_preserve_recall(spark, spread_out, threshold):
    rng = random.Random(10)

    def random_word(length):
        return "".join(rng.choices(string.ascii_uppercase, k=length))

    names = [random_word(22) for _ in range(350)]
    common_prefix = random_word(80)
    texts = [
        f"{name} SIN DIRECCION CONOCIDA EN EL PADRON"
        for name in names + [name[:-1] + "9" for name in names[:60]]
    ]
    texts += [f"{common_prefix} {number}" for number in range(25)]

    pairs_df = similar_pairs(
        make_texts_without_owners(spark, texts), threshold, crowded=4
    )

    actual = {
        tuple(sorted([row.a.text, row.b.text])): row.similarity
        for row in pairs_df.collect()
    }
    assert_high_recall(actual, brute_force_matches(zip(texts, texts), threshold))


def test_oversized_boilerplate_buckets_are_split_not_dropped(spark):
    rng = random.Random(13)
    names = ["".join(rng.choices(string.ascii_uppercase, k=25)) for _ in range(3000)]
    texts = [
        f"{name} SIN DIRECCION CONOCIDA EN EL PADRON{suffix}"
        for name in names
        for suffix in ("", " 1")
    ]
    texts_df = make_texts_without_owners(spark, texts)

    unsplit_members, split_members = (
        candidate_buckets(texts_df, 0.8, max_bucket_size).collect()
        for max_bucket_size in (len(texts), 60)
    )

    assert (
        sum(member.size - 1 for member in split_members)
        < sum(member.size - 1 for member in unsplit_members) / 2
    )
    oversized_buckets = {
        member.bucket for member in unsplit_members if member.size > 60
    }
    assert oversized_buckets and oversized_buckets <= {
        bucket for member in split_members for bucket in (member.bucket, member.origin)
    }


def test_hot_key_customer_is_not_compared_with_itself(spark, tmp_path):
    # Synthetic company with 10,000 branches.
    name = "Distribuidora Comercial del Norte"
    street = "Avenida de los Incas 1200, Trujillo, oficina"
    clientes = [
        (1, None, name, None, f"{street} {number}", None) for number in range(10_000)
    ]
    clientes.append((2, None, name, None, f"{street} B", None))

    texts = [f"{name} {street} {suffix}".upper().replace(",", "") for suffix in "1B"]
    (similarity,) = brute_force_matches(enumerate(texts), 0.8).values()
    assert_rows_equal(
        customer_fuzzy_matches(spark, write_extracts(tmp_path, clientes=clientes)),
        [(1, 2, similarity)],
    )
