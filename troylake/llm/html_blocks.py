"""Parse web pages into leaf blocks and compute their tag-path and hashed-word features.

A leaf block is the text between two block-level tags. Scripts, styles and other elements that a
browser doesn't render as text produce no blocks.
"""

import re
import zlib
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from troylake.llm.arrays import hash_strings, lengths_to_row_indices
from troylake.llm.text import split_words

Attributes = list[tuple[str, str | None]]

# HTML elements grouped by layout behaviour.
_BLOCK_TAGS = """
    address article aside blockquote body button caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul
""".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_RENDERED_TAGS = set("""
    audio canvas iframe noscript object script select style svg template textarea title video
    """.split())
# Open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, roles and class-name keywords that identify the regions of a page.
_ARTICLE_WORDS = set("article articlebody entry post story".split())
_MAIN_WORDS = set("content main".split())
_BOILERPLATE_WORDS = set("""
    ad ads advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs button
    comment comments complementary consent contentinfo cookie cookies copyright dialog foot footer
    form gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination popup promo recommended related replies reply respond search share sharing side
    sidebar signup social sponsor sponsored subscribe toolbar topbar widget
    """.split())
_NAMING_ATTRIBUTES = {"class", "id", "itemprop", "role"}
_NAME_WORD_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# Modifier classes such as "has-sidebar" or "tag-social" don't identify an element's role.
_QUALIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without|tag|category)[-_]\S*")

# A tag path is a bitmask: three region flags (article, main, boilerplate), then the block tags,
# then hashed class-name words.
ARTICLE, MAIN, FURNITURE = 0, 1, 2
_TAG_BITS = {tag: 1 << bit for bit, tag in enumerate(_BLOCK_TAGS, 3)}
_FIRST_NAME_BIT = 3 + len(_BLOCK_TAGS)
PATH_SIZE = 128
_WORD_HASH_BUCKETS = 64
VECTOR_SIZE = PATH_SIZE + _WORD_HASH_BUCKETS + 2


class Block(NamedTuple):
    text: str
    path: int
    link_share: float


class _OpenElement(NamedTuple):
    """An element on the parser stack, with its tag path, nearest block tag and visibility."""

    tag: str
    path: int
    block: str
    shown: bool


def extract_leaf_blocks(html: str) -> list[Block]:
    """Return a page's blocks in document order, with entities decoded and whitespace collapsed."""
    parser = _BlockParser()
    # Browsers treat marked sections ("<![") as comments, but some of them make HTMLParser raise.
    parser.feed(html.replace("<![", "<!-[").replace("\0", "").removeprefix("\N{BOM}"))
    parser.close()
    parser.end_block()
    return parser.blocks


def vectorize_blocks(blocks: list[Block]) -> np.ndarray:
    """Return one feature vector per block: tag path, hashed bag of words, length, link density."""
    path_bytes = b"".join(
        block.path.to_bytes(PATH_SIZE // 8, "little") for block in blocks
    )
    path_bits = np.unpackbits(np.frombuffer(path_bytes, np.uint8), bitorder="little")
    texts = pa.array([block.text for block in blocks], pa.string())
    words, offsets = split_words(pc.utf8_lower(texts))
    lengths = np.diff(offsets)
    flat_indices = lengths_to_row_indices(lengths) * _WORD_HASH_BUCKETS + (
        hash_strings(words) % _WORD_HASH_BUCKETS
    ).astype(np.int64)
    term_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_HASH_BUCKETS
    ).reshape(-1, _WORD_HASH_BUCKETS)

    vectors = np.empty((len(blocks), VECTOR_SIZE), np.float32)
    vectors[:, :PATH_SIZE] = path_bits.reshape(-1, PATH_SIZE)
    # Smooth term frequencies so that a block's only word doesn't weigh as much as its markup.
    vectors[:, PATH_SIZE:-2] = term_counts / (lengths[:, None] + 16)
    vectors[:, -2] = np.log1p(lengths) / 4
    vectors[:, -1] = [block.link_share for block in blocks]
    return vectors


def derive_content_labels(vectors: np.ndarray) -> np.ndarray:
    """Derive weak training labels for one page's blocks from its markup.

    Content blocks are the non-boilerplate blocks in the most specific region the page marks up
    (article, then main). If it marks neither, they are those that aren't mostly links.
    """
    is_candidate = vectors[:, FURNITURE] == 0
    is_prose = is_candidate & (vectors[:, -1] < 0.5)
    for region_mask in (
        is_candidate & (vectors[:, ARTICLE] > 0),
        is_prose & (vectors[:, MAIN] > 0),
    ):
        if region_mask.any():
            return region_mask
    return is_prose


def _extend_path(path: int, tag: str, attributes: Attributes) -> int:
    """Return an element's tag path, given its parent's ``path``."""
    path |= _TAG_BITS.get(tag, 0)
    if tag in ("html", "body"):
        return path
    words = {tag}
    for name, value in attributes:
        if value and name in _NAMING_ATTRIBUTES:
            for word in map(
                str.lower, _NAME_WORD_PATTERN.findall(_QUALIFIER_PATTERN.sub("", value))
            ):
                words.add(word)
                bucket = zlib.crc32(word.encode()) % (PATH_SIZE - _FIRST_NAME_BIT)
                path |= 1 << (_FIRST_NAME_BIT + bucket)
    for bit, keywords in enumerate((_ARTICLE_WORDS, _MAIN_WORDS, _BOILERPLATE_WORDS)):
        path |= (not words.isdisjoint(keywords)) << bit
    # Clear the boilerplate flag: some sites wrap the whole page in a <form>, and an article's title
    # is often inside its <header>.
    if tag == "main" or (tag == "h1" and path >> ARTICLE & 1):
        path &= ~(1 << FURNITURE)
    return path


class _BlockParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", 0, "", True)]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._path, self._size, self._linked = -1, 0, 0

    def handle_starttag(self, tag: str, attrs: Attributes) -> None:
        is_block = tag in _TAG_BITS
        if is_block and self._stack[-1].shown:
            self.end_block()
        if is_block and self._stack[-1].tag not in _NON_RENDERED_TAGS:
            while (
                block_tag := self._stack[-1].block
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._close(block_tag)
        if tag == "br":
            self._pieces.append(" ")
        if tag not in _VOID_TAGS:
            parent = self._stack[-1]
            is_visible = (
                parent.shown and tag not in _NON_RENDERED_TAGS and not _is_hidden(attrs)
            )
            path = _extend_path(parent.path, tag, attrs)
            self._stack.append(
                _OpenElement(tag, path, tag if is_block else parent.block, is_visible)
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._close(tag)
        if tag in _TAG_BITS and self._stack[-1].shown:
            self.end_block()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.shown:
            self._pieces.append(data)
            if not data.isspace():
                self._path &= element.path
                self._size += len(data)
                self._linked += len(data) * (self._open["a"] > 0)

    def end_block(self) -> None:
        """Flush buffered text as a block whose path is the intersection of its fragments' paths."""
        if self._size:
            text = " ".join("".join(self._pieces).split())
            self.blocks.append(Block(text, self._path, self._linked / self._size))
        self._pieces, self._path, self._size, self._linked = [], -1, 0, 0

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and its descendants. Unmatched end tags are ignored."""
        open_count = self._open[tag]
        while open_count and self._open[tag] == open_count:
            self._open[self._stack.pop().tag] -= 1


def _is_hidden(attributes: Attributes) -> bool:
    return any(
        name == "hidden"
        or (name == "style" and "display:none" in (value or "").replace(" ", ""))
        for name, value in attributes
    )
