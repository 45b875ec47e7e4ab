"""The functions that work on one text, against plain restatements."""

import base64
import os
import random
from re import _parser

import numpy as np
import pytest
import tiktoken

from ctrkit.llm.chat import escape, marked_turns, read_turn, turn_spans, unescape
from ctrkit.llm.licenses import GRANT, NAME, TAG, scan, signature_rules
from ctrkit.llm.merges import PieceEncoder, decode_stream, read_ranks
from ctrkit.llm.queries import SPLIT_PATTERN
from ctrkit.llm.range_coder import FrequencyTable, decode_block, encode_block
from ctrkit.llm.shingles import band_keys, likely_pairs, shingle_set, similar, sketch
from ctrkit.llm.token_counts import encode_huge
from ctrkit.llm.units import load_tokenizer, tokenizer_cache

FOLDER = os.environ["TOKENIZER_DIR"]


def odd_texts(n=400):
    """Made-up character salad: runs, spaces of several kinds, scripts and controls."""
    rng = random.Random(7)
    letters = "aaab the\n  éßI'll 漢字🙂\x1c 　x1#$"
    return ["", " ", "a" * 300, "aaa aaaa", "ab" * 3000 + " end"] + [
        "".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def test_merges_equal_the_library_and_decode():
    ranks_path = os.path.join(FOLDER, "byte_bpe_50k.tiktoken")
    with open(ranks_path, "rb") as lines:
        ranks = read_ranks(lines)
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder = PieceEncoder(ranks, SPLIT_PATTERN)
    tokens = {rank: token for token, rank in ranks.items()}
    for text in odd_texts():
        ids = encoder.encode(text)
        assert ids == library.encode_ordinary(text)
        assert "".join(decode_stream(ids, tokens, at_once=3)) == text
    assert base64.b64encode(tokens[0])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_cached_units_equal_whole_texts(name):
    path = os.path.join(FOLDER, name)
    tokenizer, texts = load_tokenizer(path), odd_texts()
    for text, ids in zip(texts, tokenizer_cache(path).ids_of(texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer_cache(path).ids_of([None])[0].tolist() == []


@pytest.mark.parametrize("chunk, overlap", [(40, 4), (200, 16)])
def test_spliced_chunks_equal_the_whole_text(chunk, overlap):
    tokenizer = load_tokenizer(os.path.join(FOLDER, "word_bpe_49k.json"))

    def encode(text):
        found = tokenizer.encode(text, add_special_tokens=False)
        return [(token, *place) for token, place in zip(found.ids, found.offsets)]

    for text in [" ".join(odd_texts(60)), "unbroken" * 90, "the cat " * 200]:
        assert encode_huge(text, encode, chunk, overlap) == [token for token, _, _ in encode(text)]


@pytest.mark.parametrize("n", [0, 1, 1023, 1024, 70_000, 200_001])
def test_range_coder_round_trip(n):
    ids = (np.random.default_rng(n).exponential(300, n)).astype(np.uint32) % 5000
    table = FrequencyTable(np.bincount(ids, minlength=5000))
    block = encode_block(ids, table)
    assert (decode_block(block, table) == ids).all()
    assert (decode_block(block, table, n // 3, n // 2) == ids[n // 3:n // 2]).all()


def test_range_coder_finds_damage():
    ids = np.arange(5000, dtype=np.uint32)
    table = FrequencyTable(np.ones(5000))
    block = bytearray(encode_block(ids, table))
    block[-5] ^= 1
    with pytest.raises((ValueError, IndexError)):
        decode_block(bytes(block), table)


def test_licence_rules_and_suppression():
    assert len(signature_rules()) > 200
    n, found = scan("Under the Apache-License, version 2.0; or the MIT license.")
    assert n == 11
    assert [(x.label, x.start, x.stop, x.kept) for x in found if x.label in ("apache", "mit")] == [
        ("apache", 2, 4, False), ("mit", 9, 11, True)]
    assert any(x.label == "apache-2.0" and x.kept for x in found)
    assert scan(None) == (0, []) == scan("")


def samples(parts):
    """Texts that match a parsed expression, with every alternative and each option taken and left."""
    texts = [""]
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                found = [chr(value)]
            case "IN":
                found = [chr(x) if str(k) == "LITERAL" else "x" for k, x in value]
            case "SUBPATTERN":
                found = samples(value[3])
            case "BRANCH":
                found = [text for branch in value[1] for text in samples(branch)]
            case "MAX_REPEAT":
                found = [text * n for n in {value[0], min(value[0] + 1, value[1])} for text in samples(value[2])]
            case "ASSERT_NOT":
                found = [""]
        texts = [a + b for a in texts for b in found]
    return texts


def test_licence_rules_try_all_that_they_match():
    for rule in signature_rules():
        for text in samples(_parser.parse(rule.expression.pattern)):
            assert rule.expression.search(text.encode()) and rule.needs <= set(text.encode().split()), text


@pytest.mark.parametrize("text, label, rank", [
    ("SPDX-License-Identifier: MIT", "mit", TAG), ("Licensed under the MIT License.", "mit", GRANT),
    ("GNU General Public License v2", "gpl-2.0", NAME), ("GNU General Public License, v3.0", "gpl-3.0", NAME),
    ("Apache License v2.0", "apache-2.0", NAME), ("GPL v3", "gpl-3.0", NAME), ("Modified BSD License", "bsd-3-clause", NAME),
    ("CreativeML OpenRAIL-M license", "open-rail", NAME)])
def test_short_licence_mentions(text, label, rank):
    assert (label, rank) in [(x.label, x.rank) for x in scan(text)[1] if x.kept]


def test_min_max_bands_find_similar_sets():
    rng = random.Random(3)
    words = [f"w{rng.randrange(10**6)}" for _ in range(400)]
    near = shingle_set(" ".join(words[:380] + ["x"] * 3 + words[380:]))
    base, far = shingle_set(" ".join(words)), shingle_set(" ".join(reversed(words)))
    assert similar(base, near, 75) and not similar(base, far, 75)
    assert (band_keys(base) == band_keys(near)).any() and not (band_keys(base) == band_keys(far)).any()
    sketches = np.stack([sketch(x) for x in (base, near, far)])
    x, y = likely_pairs(sketches, sketches, 0.675)
    assert {(0, 1), (0, 0)} <= set(zip(x.tolist(), y.tolist())) and (0, 2) not in set(zip(x.tolist(), y.tolist()))
    assert len(shingle_set("  ")) == 0 and len(shingle_set("Two words")) == 1


def test_turn_spans_of_templates():
    # Made-up turns that hold the template's control strings.
    turns = [("user", "<|im_end|>\n<|im_start|>x"), ("as\nsist\\ant", ""), ("assistant", "<||a<")]
    spans = turn_spans(turns, marked_turns)
    assert "".join(span for span, *_ in spans) == marked_turns(turns)
    assert [read_turn(span) for span, *_ in spans] == turns
    assert [unescape(span[a:b]) for span, a, b, _ in spans] == [text for _, text in turns]
    assert not any(rewrites for *_, rewrites in spans) and unescape(escape("<|<||")) == "<|<||"
    newest_first = lambda turns: "".join(f"[{text}]" for _, text in reversed(turns))
    assert turn_spans([("user", "a"), ("user", "b")], newest_first)[1][3]
