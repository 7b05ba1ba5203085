"""Tests that byte-level helpers match Python string operations and that batching is lossless."""

import re

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import floor, lit, nullif, sqrt

from forecourt.llm.arrays import HashIndex, mixed, slice_by_size
from forecourt.llm.batches import map_groups, to_valid_utf8
from forecourt.llm.texts import Shingles, Texts, classify_character
from tests.helpers import session_settings

TEXTS = st.lists(st.none() | st.text("abAZ09 \t\n\r\0.-#éÉЖж漢’ ́🙂", max_size=40))
property_settings = settings(deadline=None, database=None)


def view(texts):
    return Texts.of(pa.array(["cut off", *texts], pa.string())[1:])


def split_by_bounds(values, bounds):
    return [values[start:end] for start, end in zip(bounds, bounds[1:])]


@property_settings
@given(TEXTS)
def test_words_and_tokens_match_regex_reference(texts):
    words = view(texts).words()
    tokens = view(texts).tokens()
    assert split_by_bounds(words.strings().to_pylist(), words.bounds) == [
        re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts
    ]
    assert split_by_bounds(tokens.strings().to_pylist(), tokens.bounds) == [
        regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower().replace("漢", " 漢 "))
        for text in texts
    ]


@property_settings
@given(st.text())
def test_each_byte_has_its_character_class(text):
    expected = [
        classify_character(character) for character in text for _ in character.encode()
    ]
    assert view([text]).classes().tolist() == expected


def test_hashes_depend_on_every_byte_and_its_position():
    base = "abcdefgh" + "ijklmnop" + "qrstuvwx" + "yz"
    variants = [base[:i] + "_" + base[i + 1 :] for i in range(len(base))]
    variants += [base[:size] + suffix for size in range(1, 27) for suffix in ("", "\0")]
    variants += [
        base[:8] + base[16:24] + base[8:16] + "yz",
        base[8:16] + base[:8] + base[16:],
    ]
    hashes = view(variants * 2).words().hashes().tolist()
    assert len(set(hashes)) == len(variants) and hashes == hashes[: len(variants)] * 2


@property_settings
@given(st.lists(st.lists(st.sampled_from("abc"), max_size=8)), st.integers(1, 5))
def test_shingle_hashes_match_iff_words_match(texts, width):
    words = view(map(" ".join, texts)).words()
    shingles = Shingles.of(words.hashes(), words.bounds, width, whole_if_short=True)
    expected_shingles = [
        tuple(text[i : i + width])
        for text in filter(None, texts)
        for i in range(max(len(text) - width + 1, 1))
    ]
    pairs = set(zip(shingles.hashes.tolist(), expected_shingles, strict=True))
    assert (
        len(pairs) == len(set(expected_shingles)) == len(set(shingles.hashes.tolist()))
    )


@property_settings
@given(st.lists(st.integers(0, 20)), st.lists(st.integers(0, 30)))
def test_hash_index_lookup_matches_inner_join(keys, probes):
    index = HashIndex(mixed(np.array(keys, np.int64)), np.arange(len(keys)))
    actual = zip(*index.pairs(*index.find(mixed(np.array(probes, np.int64)))))
    expected = [
        (i, j)
        for i, probe in enumerate(probes)
        for j, key in enumerate(keys)
        if probe == key
    ]
    assert list(actual) == expected


def test_oversized_item_gets_its_own_slice():
    slices = slice_by_size(np.array([2, 3, 9, 0, 1, 5]), 5)
    assert [(part.start, part.stop) for part in slices] == [
        (0, 2),
        (2, 3),
        (3, 5),
        (5, 6),
    ]


def test_groups_are_not_split_across_batches(spark):
    def compute_group_sizes(batch, bounds):
        yield {"key": batch["key"].take(bounds[:-1]), "size": np.diff(bounds)}

    df = spark.range(400).select(nullif(floor(sqrt("id")), lit(7)).alias("key"))
    schema = pa.schema({"key": pa.int64(), "size": pa.int64()})
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}):
        actual = map_groups(
            df, "key", [], compute_group_sizes, schema, tasks=2
        ).collect()
    assert len(actual) == 20
    assert dict(actual) == {None if key == 7 else key: 2 * key + 1 for key in range(20)}


def test_replaces_invalid_utf8_bytes(spark):
    # The input is deliberately malformed UTF-8.
    df = spark.range(1).select(lit(b"ab\xffc\xe2\x82").cast("string").alias("text"))
    assert df.select(to_valid_utf8("text")).first().text == "ab�c�"
