"""Parse an HTML page into text blocks and the scored containers that enclose them.

Like a browser, the parser tolerates malformed HTML such as unclosed paragraphs and truncated
pages. It runs in time linear in the page size, regardless of nesting depth.
"""

import html
import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import xxhash

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    r"|(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\b[^>]*+>?|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_NUMBER = re.compile(r"\d+")
_NAME_PART = re.compile(r"[a-z]+")
# Python rejects integer strings with thousands of digits; eight already exceed the Unicode range.
_OVERLONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their role in a page.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
_DOCUMENT_TAGS = {"html", "head", "body"}
_PARAGRAPH_TAGS = set(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre address caption figcaption summary".split()
)
_CONTAINER_TAGS = set(
    "article aside blockquote center details dialog div dl fieldset figure footer form header "
    "main menu nav ol section table tbody td tfoot th thead tr ul".split()
)
_BLOCK_TAGS = _PARAGRAPH_TAGS | _CONTAINER_TAGS | {"hr"}
_BOILERPLATE_TAGS = set(
    "aside button dialog footer form header menu nav select svg template".split()
)
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate, unless the name also has a layout word.
_BOILERPLATE_WORDS = set(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer header masthead menu modal nav navbar "
    "navigation newsletter notice popup promo related share sidebar social sponsored subscribe".split()
)
_LAYOUT_WORDS = {"has", "no", "with", "without", "tag", "category"}

# The weight of a container's text in its parent's score, and multipliers for main-content tags.
_SCORE_DECAY = 0.7
_TAG_BONUS = {"article": 3.0, "main": 2.0}

# Link count and link density thresholds for classifying a container as a menu.
_MENU_MIN_LINKS = 3
_MENU_LINK_DENSITY = 0.8


@dataclass(slots=True)
class Container:
    """An element that contains text blocks. ``key`` is the hash of its normalised path."""

    parent: "Container | None"
    step: str
    key: int
    first_block: int
    bonus: float = 1.0
    end_block: int = 0
    prose: float = 0.0
    characters: int = 0
    linked_characters: int = 0
    links: int = 0

    @property
    def score(self) -> float:
        """The length of non-link text, decayed by nesting depth and scaled by the tag bonus."""
        return self.prose * self.bonus

    @property
    def path(self) -> str:
        """The path of tags and classes from the root, with numbers replaced by ``#``."""
        steps, container = [], self
        while container:
            steps.append(container.step)
            container = container.parent
        return ">".join(reversed(steps))


class Outline:
    """A page's non-boilerplate text ``blocks`` and their ``containers``, in document order."""

    def __init__(self, markup: str):
        self.blocks: list[str] = []
        self.containers = [Container(None, "body", 0, 0)]
        self._container = self.containers[0]
        self._stack: list[tuple[str, bool, bool]] = []
        self._open = Counter()
        self._in_furniture = False
        self._pieces: list[str] = []
        self._linked = 0

        parts = _MARKUP.split(markup)
        for text, _, closing, tag, attributes in zip(
            *(parts[group::5] for group in range(5))
        ):
            if text:
                self._add_text(text)
            if closing:
                self._end_tag(tag.lower())
            elif tag:
                self._start_tag(tag.lower(), attributes)
        self._add_text(parts[-1])
        while self._stack:
            self._pop()
        self._end_block()
        self._container.end_block = len(self.blocks)

    def best(self) -> Container | None:
        """Return the highest-scoring container (the first on ties), or None if all score zero."""
        best = max(self.containers, key=lambda container: container.score)
        return best if best.score else None

    def text_of(self, containers: Sequence[Container]) -> str:
        """Join the containers' blocks with spaces. The containers must not overlap."""
        spans = (self.blocks[node.first_block : node.end_block] for node in containers)
        return " ".join(block for span in spans for block in span)

    def _add_text(self, text: str) -> None:
        if self._in_furniture:
            return
        if "&" in text:
            text = html.unescape(_OVERLONG_CHAR_REFERENCE.sub(r"&#\1", text))
        self._pieces.append(text)
        if self._open["a"]:
            self._linked += len(text.strip())

    def _start_tag(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_tag("p")
        while self._stack and self._stack[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag == "br":
            self._add_text(" ")
        if (
            tag in _VOID_TAGS
            or tag in _DOCUMENT_TAGS
            or (tag == "svg" and attributes.endswith("/"))
        ):
            return

        parent_in_boilerplate = self._in_furniture
        is_container = False
        # Some sites wrap the whole page in a form, so keep <main> even inside boilerplate.
        if not parent_in_boilerplate or tag == "main":
            attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE.findall(attributes)
            }
            self._in_furniture = tag in _BOILERPLATE_TAGS or _is_boilerplate(attrs)
            is_container = tag in _CONTAINER_TAGS and not self._in_furniture
            if is_container:
                self._enter(tag, attrs.get("class", ""))
            self._container.links += tag == "a"
        self._stack.append((tag, is_container, parent_in_boilerplate))
        self._open[tag] += 1

    def _end_tag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            self._pop()

    def _pop(self) -> None:
        tag, is_container, self._in_furniture = self._stack.pop()
        self._open[tag] -= 1
        if tag in _BLOCK_TAGS:
            self._end_block()
        if is_container:
            self._leave()

    def _enter(self, tag: str, classes: str) -> None:
        step = ".".join([tag, *sorted(set(_NUMBER.sub("#", classes.lower()).split()))])
        key = xxhash.xxh64_intdigest(step.encode(), self._container.key) >> 1
        bonus = _TAG_BONUS.get(tag, 1.0)
        self._container = Container(self._container, step, key, len(self.blocks), bonus)
        self.containers.append(self._container)

    def _leave(self) -> None:
        child = self._container
        parent = self._container.parent
        if (
            child.links >= _MENU_MIN_LINKS
            and child.linked_characters > _MENU_LINK_DENSITY * child.characters
        ):
            del self.blocks[child.first_block :]
            while self.containers.pop() is not child:
                pass
        else:
            child.end_block = len(self.blocks)
            parent.prose += _SCORE_DECAY * child.prose
            parent.characters += child.characters
            parent.linked_characters += child.linked_characters
            parent.links += child.links
        self._container = parent

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if block := " ".join("".join(self._pieces).split()):
            linked_chars = min(self._linked, len(block))
            self.blocks.append(block)
            self._container.prose += len(block) - linked_chars
            self._container.characters += len(block)
            self._container.linked_characters += linked_chars
        self._pieces, self._linked = [], 0


def _is_boilerplate(attributes: dict[str, str]) -> bool:
    if "hidden" in attributes or "display:none" in attributes.get("style", "").replace(
        " ", ""
    ):
        return True
    names = " ".join(attributes.get(key, "") for key in ("class", "id", "role"))
    parts = (_NAME_PART.findall(name) for name in names.lower().split())
    return any(
        _LAYOUT_WORDS.isdisjoint(p) and not _BOILERPLATE_WORDS.isdisjoint(p)
        for p in parts
    )
