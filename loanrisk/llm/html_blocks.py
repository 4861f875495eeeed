"""HTML parsing into text blocks and the hashed element subtrees that contain them."""

import re
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import accumulate

import xxhash

# Elements whose content is never treated as page text.
_NON_CONTENT_TAGS = set(
    "script style title template noscript iframe object svg canvas select textarea button".split()
)
# Elements without content or an end tag.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Prose elements and layout containers. Both start a new block.
_PROSE_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote caption figcaption summary".split()
)
_BLOCK_TAGS = _PROSE_TAGS | set(
    "html body main article section div header footer nav aside form fieldset dialog menu ul ol dl "
    "table thead tbody tfoot tr figure address details center hgroup hr".split()
)
# Maps a start tag to the open elements it implicitly closes and the elements that bound the search.
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}

# Tags, ARIA roles and class or id keywords that mark boilerplate around the main content.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "dialog", "menu"}
_BOILERPLATE_ROLES = set(
    "navigation banner contentinfo complementary search dialog alert alertdialog menu".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^|\s)(?:(?!(?:has|with|no|and|tag|category)[-_])[a-z0-9]+[-_]+){0,3}"
    r"(?:ads?|adverts?|advertisement|sponsor(?:ed)?|promo|banner|cookies?|consent|notice|popup|"
    r"newsletter|subscribe|nav|navbar|navigation|menu|breadcrumbs?|pagination|sidebar|related|"
    r"share|social|comments?|replies|masthead|footer)(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects integer strings with thousands of digits. Eight already exceed every code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

PAGE_TYPE = (
    "struct<blocks: array<struct<text: string, in_article: boolean, furniture: boolean>>, "
    "subtrees: array<struct<hash: long, first: int, end: int, prose: boolean>>>"
)


def read_page(html: str) -> dict:
    """Parse a page into the ``PAGE_TYPE`` schema. Each subtree spans blocks ``[first, end)``.

    A block is flagged as boilerplate (``furniture``) if the markup identifies it as a menu, advert
    or similar, or if it contains only links and is outside an article. A subtree's hash covers its
    tags and text but not its attributes. A subtree is flagged as ``prose`` if it is a prose
    element, is inside an article, or contains most of the non-boilerplate text.
    """
    parser = _PageParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    parser.close()
    offsets = [
        0,
        *accumulate(
            len(text) * (not is_boilerplate)
            for text, _, is_boilerplate in parser.blocks
        ),
    ]
    subtrees = [
        (
            digest,
            first,
            end,
            is_prose or 2 * (offsets[end] - offsets[first]) > offsets[-1],
        )
        for digest, first, end, is_prose in parser.subtrees
    ]
    return {"blocks": parser.blocks, "subtrees": subtrees}


@dataclass(slots=True)
class _Element:
    tag: str
    first_block: int = 0
    unseen: bool = False
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    content: list[str] = field(default_factory=list)


class _PageParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks, self.subtrees = [], []
        self.open, self.depths = [_Element("")], {}
        self.fragments, self.has_plain_words = [], False

    def handle_starttag(self, tag, attrs):
        if tag in _BLOCK_TAGS:
            self._end_block()
            self._close_from(self._depth(["p"]))
            tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
            if tags_to_close and self._depth(tags_to_close) > self._depth(scope_tags):
                self._close_from(self._depth(tags_to_close))
        if tag == "br":
            self.fragments.append(" ")
        elif tag not in _VOID_TAGS:
            self.depths.setdefault(tag, []).append(len(self.open))
            self.open.append(
                _make_child_element(self.open[-1], tag, dict(attrs), len(self.blocks))
            )

    def handle_endtag(self, tag):
        if tag in _BLOCK_TAGS:
            self._end_block()
        self._close_from(self._depth([tag]))

    def handle_data(self, data):
        if not self.open[-1].unseen:
            self.fragments.append(data)
            if not self.open[-1].in_link and any(map(str.isalnum, data)):
                self.has_plain_words = True

    def parse_marked_section(self, i, report=1):
        # Treat "<![" as a comment, as browsers do; the standard parser may raise an error on it.
        return self.parse_bogus_comment(i, report)

    def close(self):
        super().close()
        self._end_block()
        self._close_from(1)

    def _depth(self, tags) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if none does."""
        return max(
            [self.depths[tag][-1] for tag in tags if self.depths.get(tag)], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self.open) > depth > 0:
            element = self.open[-1]
            if element.tag in _BLOCK_TAGS:
                self._end_block()
                if element.content:
                    self._add_subtree(element, self.open[-2])
            self.depths[self.open.pop().tag].pop()

    def _add_subtree(self, element: _Element, parent: _Element) -> None:
        digest = (
            xxhash.xxh3_64_intdigest(
                "\n".join([element.tag, *element.content]).encode()
            )
            >> 1
        )
        is_prose = element.in_article or element.tag in _PROSE_TAGS
        self.subtrees.append((digest, element.first_block, len(self.blocks), is_prose))
        parent.content.append(f"\t{digest}")

    def _end_block(self) -> None:
        if self.fragments:
            element = self.open[-1]
            if text := " ".join("".join(self.fragments).split()):
                is_menu = not (self.has_plain_words or element.in_article)
                self.blocks.append(
                    (text, element.in_article, element.furniture or is_menu)
                )
                element.content.append(text)
            self.fragments, self.has_plain_words = [], False


def _make_child_element(
    parent: _Element, tag: str, attributes: dict, first_block: int
) -> _Element:
    role = None
    is_hidden = False
    has_boilerplate_name = False
    if attributes:
        role = attributes.get("role")
        is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
            attributes.get("style") or ""
        )
        class_and_id = (
            f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower()
        )
        has_boilerplate_name = tag not in (
            "html",
            "body",
            "main",
        ) and _BOILERPLATE_NAME_PATTERN.search(class_and_id)
    is_page_header = tag == "header" and not parent.in_article
    is_boilerplate = bool(
        has_boilerplate_name
        or is_page_header
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
    )
    is_block = tag in _BLOCK_TAGS
    return _Element(
        tag,
        first_block,
        unseen=bool(
            parent.unseen
            or is_hidden
            or tag in _NON_CONTENT_TAGS
            or is_boilerplate
            and not is_block
        ),
        # "main" resets the flag: some sites wrap the page in a form or name a wrapper after its sidebar.
        furniture=(parent.furniture or is_boilerplate) and "main" not in (tag, role),
        in_article=parent.in_article or tag in ("article", "main") or role == "main",
        in_link=parent.in_link or tag == "a",
        content=[] if is_block else parent.content,
    )
