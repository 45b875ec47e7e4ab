"""Token counts of whole documents, however long.

Huge documents are tokenized in overlapping chunks with offsets. Two chunks are
joined at a place in their overlap where both have a token boundary beside the
same white space and the same token after it: pieces never run across white
space, so left of it the first chunk is right, and right of it the second. If
there is no such place, the overlap is widened, up to the whole chunk, and then
the chunk is.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ctrkit.llm.rows import map_texts
from ctrkit.llm.units import load_tokenizer, tokenizer_cache

HUGE = 50_000  # characters
CHUNK = 32_768
OVERLAP = 256

Token = tuple[int, int, int]  # id, start, stop


def joint(text: str, left: list[Token], right: list[Token], at: int) -> int | None:
    """Where the tokens of two chunks may be joined; ``right`` begins at ``at``."""
    begins = {start: token for token, start, _ in left if start > at}
    for token, start, _ in right:
        if begins.get(start) == token and text[start - 1].isspace() and not "\x1c" <= text[start - 1] <= "\x1f":
            return start
    return None


def encode_huge(text: str, encode: Callable[[str], list[Token]], chunk: int = CHUNK,
                overlap: int = OVERLAP) -> list[int]:
    """The ids that encoding the whole text gives, from chunks of about ``chunk`` characters."""
    def tokens(start: int, stop: int) -> list[Token]:
        return [(token, a + start, b + start) for token, a, b in encode(text[start:stop])]

    ids: list[int] = []
    start, stop = 0, min(chunk, len(text))
    left = tokens(start, stop)
    while stop < len(text):
        width, place = overlap, None
        while place is None and width < stop - start:
            at = stop - width
            after = min(at + max(chunk, 2 * width), len(text))
            right = tokens(at, after)
            place = joint(text, left, right, at)
            width *= 2
        if place is None:  # one unbroken run: the chunk itself must grow
            stop = min(start + 2 * (stop - start), len(text))
            left = tokens(start, stop)
            continue
        ids += [token for token, begin, _ in left if begin < place]
        left = [token for token in right if token[1] >= place]
        start, stop = place, after
    return ids + [token for token, _, _ in left]


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row per document: id, ``n_bytes`` in UTF-8, ``n_tokens``, ``over_limit``.

    Counts are those of the tokenizer file over the whole text, without added
    special tokens. Null texts count as empty: no bytes, no tokens.
    """
    def make():
        cache, tokenizer = tokenizer_cache(tokenizer_path), load_tokenizer(tokenizer_path)

        def with_offsets(text):
            found = tokenizer.encode(text, add_special_tokens=False)
            return [(token, *place) for token, place in zip(found.ids, found.offsets)]

        def run(texts):
            huge = {i for i, text in enumerate(texts) if text and len(text) > HUGE}
            found = cache.ids_of(["" if i in huge else text for i, text in enumerate(texts)])
            return [(len((text or "").encode()),
                     len(encode_huge(text, with_offsets) if i in huge else found[i]))
                    for i, text in enumerate(texts)]
        return run

    return map_texts(docs, make, "n_bytes bigint, n_tokens bigint", id_col, text_col) \
        .withColumn("over_limit", F.col("n_tokens") > limit)
