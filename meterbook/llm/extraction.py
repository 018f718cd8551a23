"""Extracts the main text of web pages by removing boilerplate repeated across their host.

A host's pages are concatenated as token streams, and a suffix array finds long substrings shared by
different pages. Blocks covered by these repeats are boilerplate, and unique text is kept.

Large hosts are hash-partitioned, with one suffix array per partition. To find repeats across
partitions, suffixes are shuffled by a truncated hash of their leading tokens, which prunes most
unique suffixes with no false negatives. The remaining candidates are counted by their full hash.
Text shared by just two pages is therefore detected on a host of any size, and the result matches
that of a single suffix array over the whole host.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from xxhash import xxh3_64_intdigest

from meterbook.llm.arrow import apply_text_udf
from meterbook.llm.lookup import Lookup
from meterbook.llm.markup import FURNITURE, HEADLINE, LINKS, TEXT, Page, parse_page
from meterbook.llm.suffixes import shared_substrings
from meterbook.llm.tallies import (
    PARTIAL_COUNTS_SCHEMA,
    distinct,
    find_repeated_hashes,
    pack_partial_counts,
    unpack_totals_and_positions,
)
from meterbook.llm.words import MAX_WINDOW, lookup_sorted, window_hashes

_PAGE_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "roles": pa.list_(pa.int8()),
        "slots": pa.list_(pa.int32()),
        "is_marked": pa.bool_(),
    }
)
_HOST_SQL = r"lower(regexp_extract(coalesce(url, ''), r'^\s*(?:[^/?#]*//)?(?:[^/?#@]*@)?([^/?#:]*)'))"
# Sentinels for block start, block end and headline words. These bytes never occur in UTF-8.
_OPEN, _CLOSE, _TITLE = b"\xfe", b"\xff", b"\xfd"
# Size of the truncated hash space per page on the host. Only affects shuffle size.
_HASHES_PER_PAGE = 2**14
# Tolerance for near-duplicate articles, whose blocks vary slightly in page frequency.
_PAGE_FREQUENCY_RATIO = 1.25
# Allows a page's comments to be up to this many times as long as its article.
_AFTER_HEADLINE_WEIGHT = 5


@dataclass(frozen=True)
class BoilerplateRules:
    """Thresholds for detecting a host's boilerplate.

    Attributes:
        min_tokens: Minimum length of a repeat. Tokens are words and block start and end markers.
        min_coverage: A block is covered if at least this fraction of its tokens are in repeats.
        site_wide_share: Minimum fraction of the host's other pages that must contain a covered
            block for it to be removed from the article body, since articles can quote each other.
        witnesses: Minimum number of those other pages. Doubled if the page's markup explicitly
            identifies the article.
        part_pages: Target number of pages per suffix array. Only affects memory use and speed.
    """

    min_tokens: int = 6
    min_coverage: float = 0.8
    site_wide_share: float = 2 / 3
    witnesses: int = 2
    part_pages: int = 256

    def __post_init__(self) -> None:
        if not 1 <= self.min_tokens <= MAX_WINDOW or self.part_pages < 1:
            raise ValueError(
                f"min_tokens must be from 1 to {MAX_WINDOW} and part_pages positive"
            )


def extract_main_text(
    pages: DataFrame, rules: BoilerplateRules | None = None
) -> DataFrame:
    """Return ``page_id``, ``url`` and the main ``text`` of each row's ``html``, one block per line.

    Repetition cannot identify reader comments, one-off adverts or the menu of a single-page host,
    so blocks that the markup identifies as such boilerplate are also removed. Pages are parsed
    once, and their visible text is shuffled once.

    Null and empty pages produce empty text, and pages without a host are grouped as one host.
    Duplicate pages, including duplicate rows, all keep their text, since boilerplate must be more
    frequent than the page's own article. If two candidate bodies are equally long, the first is
    used. Other columns are ignored, and empty input produces empty output.
    """
    rules = rules or BoilerplateRules()
    with_host = pages.selectExpr(
        "CAST(page_id AS long)",
        "CAST(url AS string)",
        "html",
        f"xxhash64({_HOST_SQL}) AS host",
    )
    host_sizes = with_host.groupBy("host").agg(count("*").alias("host_pages"))
    parsed = with_host.withColumn(
        "page", apply_text_udf("html", lambda: _parse_and_compress, _PAGE_TYPE)
    ).drop("html")
    partitions = (
        Lookup(host_sizes.filter(f"host_pages > {rules.part_pages}"), "host")
        .join(parsed, "left", spread_by="url")
        .selectExpr("*", f"coalesce(ceil(host_pages / {rules.part_pages}), 1) AS parts")
        .selectExpr("*", "pmod(xxhash64(page_id, url, page.text), parts) AS part")
        .groupBy("host", "part")
    )

    def find_candidates(partition: pa.Table) -> pa.Table:
        streams, _, hashes = _tokenise(partition, rules)
        substrings = shared_substrings(streams, rules.min_tokens, 2)
        repeated_hashes = window_hashes(substrings.ravel(), rules.min_tokens)[
            :: rules.min_tokens
        ]
        min_counts = np.full(len(hashes), int(partition["parts"][0].as_py() > 1))
        min_counts[hashes.searchsorted(repeated_hashes)] = 2
        positions = min_counts.nonzero()[0]
        hash_bits = (_get_host_page_count(partition) * _HASHES_PER_PAGE).bit_length()
        return pack_partial_counts(
            partition, hashes, positions, min_counts[positions], hash_bits
        )

    def count_pages(partition: pa.Table, candidates: pa.Table) -> pa.Table:
        _, windows, hashes = _tokenise(partition, rules)
        _, positions = unpack_totals_and_positions(candidates)
        candidate_hashes = hashes[positions]
        indices = np.arange(1, len(positions) + 1)
        counts = np.zeros(len(positions) + 1, np.int64)
        for page_windows in windows:
            counts[lookup_sorted(page_windows, candidate_hashes, indices)] += 1
        return pack_partial_counts(partition, hashes, positions, counts[1:])

    def remove_boilerplate(partition: pa.Table, repeats: pa.Table) -> pa.Table:
        texts = pa.array(_extract_main_texts(partition, repeats, rules), pa.string())
        return partition.select(["page_id", "url"]).append_column("text", texts)

    candidates = find_repeated_hashes(
        partitions.applyInArrow(find_candidates, PARTIAL_COUNTS_SCHEMA)
    )
    repeats = find_repeated_hashes(
        partitions.cogroup(candidates).applyInArrow(count_pages, PARTIAL_COUNTS_SCHEMA)
    )
    return partitions.cogroup(repeats).applyInArrow(
        remove_boilerplate, "page_id long, url string, text string"
    )


def _parse_and_compress(markup: str) -> tuple:
    """Parse a page and compress its text with zstd, which far outperforms shuffle compression."""
    page = parse_page(markup)
    return zstandard.compress(page.text.encode()), *page[1:]


def _text(page: pa.StructScalar) -> bytes:
    return zstandard.decompress(page["text"].as_py())


def _get_host_page_count(partition: pa.Table) -> int:
    return partition["host_pages"][0].as_py() or len(partition)


def _iter_token_streams(partition: pa.Table) -> Iterator[np.ndarray]:
    """Yield each page's token hashes, tagging headlines so they don't match links citing them."""
    for page in partition["page"]:
        blocks = _text(page).split(b"\n")
        for i in np.flatnonzero(page["roles"].values.to_numpy() == HEADLINE):
            blocks[i] = _TITLE + blocks[i].replace(b" ", b" " + _TITLE)
        tokens = (b" %b %b " % (_CLOSE, _OPEN)).join(blocks).split()
        yield np.fromiter(map(xxh3_64_intdigest, [_OPEN, *tokens, _CLOSE]), np.uint64)


def _tokenise(
    partition: pa.Table, rules: BoilerplateRules
) -> tuple[list, list, np.ndarray]:
    """Return each page's tokens and window hashes, plus the partition's distinct window hashes."""
    streams = list(_iter_token_streams(partition))
    windows = [window_hashes(stream, rules.min_tokens) for stream in streams]
    return streams, windows, distinct(np.concatenate(windows))


def _extract_main_texts(
    partition: pa.Table, repeats: pa.Table, rules: BoilerplateRules
) -> Iterator[str]:
    streams, windows, hashes = _tokenise(partition, rules)
    page_counts, positions = unpack_totals_and_positions(repeats)
    hashes = hashes[positions]
    host_pages = _get_host_page_count(partition)
    for page_struct, stream, page_windows in zip(
        partition["page"], streams, windows, strict=True
    ):
        page = Page(**page_struct.as_py() | {"text": _text(page_struct).decode()})
        if set(page.roles) <= {FURNITURE}:
            yield ""
            continue
        window_freqs = lookup_sorted(page_windows, hashes, page_counts)
        is_main = _main_content_mask(
            page,
            _block_page_frequencies(stream, window_freqs, rules),
            host_pages,
            rules,
        )
        yield "\n".join(compress(page.text.split("\n"), is_main))


def _block_page_frequencies(
    stream: np.ndarray, window_freqs: np.ndarray, rules: BoilerplateRules
) -> np.ndarray:
    """Return each block's page frequency, given that of the repeat starting at each token."""
    block_starts = (stream == xxh3_64_intdigest(_OPEN)).nonzero()[0]
    freqs = np.zeros(len(stream), np.int64)
    for shift in range(rules.min_tokens if window_freqs.any() else 0):
        shifted_freqs = freqs[shift : shift + len(window_freqs)]
        np.maximum(shifted_freqs, window_freqs, out=shifted_freqs)
    is_covered = (
        np.add.reduceat((freqs > 0) - rules.min_coverage, block_starts) >= -1e-9
    )
    min_freqs = np.minimum.reduceat(np.where(freqs, freqs, freqs.max()), block_starts)
    return np.where(is_covered, min_freqs, 1)


def _main_content_mask(
    page: Page, block_freqs: np.ndarray, host_pages: int, rules: BoilerplateRules
) -> np.ndarray:
    """Return a mask of the non-boilerplate blocks from the headline to the end of the body."""
    roles = np.array(page.roles)
    slots = np.array(page.slots)
    lengths = np.fromiter(map(len, page.text.split("\n")), int)
    content_scores = lengths * (roles <= HEADLINE) / block_freqs
    in_body = slots == _find_body_slot(roles, slots, content_scores)
    body = (in_body & (content_scores > 0)).nonzero()[0]
    if not len(body):
        return (roles != FURNITURE) & page.is_marked

    article_freq = _article_page_frequency(
        block_freqs[body], lengths[body] * (roles[body] == TEXT)
    )
    min_other_pages = 2 * rules.witnesses if page.is_marked else rules.witnesses
    threshold = max(
        min_other_pages, rules.site_wide_share * (host_pages - article_freq)
    )
    is_covered = (block_freqs >= _PAGE_FREQUENCY_RATIO * article_freq) & (
        ~in_body | (block_freqs - article_freq >= threshold)
    )
    is_main = (roles != FURNITURE) & ~is_covered & (in_body | (roles != LINKS))
    if not page.is_marked:
        body = body[is_main[body]]
        headlines = (is_main & (roles == HEADLINE))[: body[-1] + 1].nonzero()[0]
        is_main[: min([body[0], *headlines[-1:]])] = is_main[body[-1] + 1 :] = False
    return is_main


def _find_body_slot(
    roles: np.ndarray, slots: np.ndarray, content_scores: np.ndarray
) -> int:
    """Return the slot with the most page-specific text, favouring the one after the headline."""
    slot_scores = np.bincount(slots, content_scores)
    text_indices = (roles == TEXT).nonzero()[0]
    if (roles == HEADLINE).any():
        headline = (content_scores * (roles == HEADLINE)).argmax()
        slot_scores[
            slots[text_indices[text_indices > headline][:1]]
        ] *= _AFTER_HEADLINE_WEIGHT
    return slot_scores.argmax()


def _article_page_frequency(block_freqs: np.ndarray, lengths: np.ndarray) -> int:
    """Estimate the article's page frequency as a length-weighted median biased to rarer blocks."""
    order = np.argsort(block_freqs)
    cumulative_weights = np.cumsum((lengths / np.sqrt(block_freqs))[order])
    return block_freqs[
        order[cumulative_weights.searchsorted(cumulative_weights[-1] / 2)]
    ]
