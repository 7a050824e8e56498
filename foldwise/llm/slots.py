"""Tokenize a page and use its host's template to extract text from the slot (container) holding the article."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import sqrt

from foldwise.llm.markup import HEADINGS, LAYOUT_TAGS, Block, parse, hash_token

# Minimum page counts for treating a text as part of the template. The lower one applies if its element always
# contains it. If it only co-occurs with other elements, more pages are needed to rule out coincidence.
MIN_PAGES_IF_OWN_ELEMENT = 3
MIN_PAGES_OTHERWISE = 8

# Score multiplier for a slot that is marked up as the article or contains the headline.
_MARKED_WEIGHT = 3
# Discount factor for a slot that is not in the template.
_UNKNOWN_WEIGHT = 0.25


class Page:
    """A page's parsed elements and text blocks. ``holder`` maps each element to the container its text belongs to."""

    def __init__(self, html: str) -> None:
        self.elements, self.blocks = parse(html)
        self.n_of_role = Counter(element.role for element in self.elements)
        self._unmask_wrappers()
        self.holder = [0]
        self.in_furniture = [False]
        self.article = [None]
        n_children = Counter(element.parent for element in self.elements)
        for index, element in enumerate(self.elements[1:], 1):
            is_paragraph = element.is_leaf and (
                self.n_of_role[element.role] > 1 or n_children[element.parent] == 1
            )
            self.holder.append(
                index
                if element.tag in LAYOUT_TAGS and not is_paragraph
                else self.holder[element.parent]
            )
            self.in_furniture.append(
                element.is_furniture or self.in_furniture[element.parent]
            )
            self.article.append(
                index if element.tag == "article" else self.article[element.parent]
            )
        self.prose = [
            block for block in self.blocks if not self.in_furniture[block.element]
        ]

    def tokens(self) -> Iterator[dict]:
        """Return one record per distinct element role and text, excluding boilerplate.

        ``chars`` counts the non-link characters that a role contains or a text adds to its ``holder``. ``story``
        hashes all non-boilerplate text and ``headline`` the headlines, to identify pages with the same article.
        """
        content_hash = hash_token(0, "".join(block.text for block in self.prose))
        headline_hash = hash_token(
            0, "".join(block.text for block in self.prose if self._tag(block) == "h1")
        )
        entries = {}

        def add_occurrence(
            token: int,
            parent_role: int | None,
            container_role: int | None,
            position: int,
        ) -> dict:
            default_entry = {
                "token": token,
                "parent": parent_role,
                "holder": container_role,
                "place": position,
                "n": 0,
                "chars": 0,
            }
            entry = entries.setdefault(token, default_entry)
            entry["n"] += 1
            return entry

        for element, is_boilerplate in zip(self.elements, self.in_furniture):
            if not is_boilerplate:
                parent_role = (
                    self.elements[element.parent].role if element.parent >= 0 else None
                )
                add_occurrence(element.role, parent_role, None, element.place)
        for block in self.prose:
            container_role = self.elements[self.holder[block.element]].role
            text_entry = add_occurrence(
                self._token(block),
                self.elements[block.element].role,
                container_role,
                block.place,
            )
            for entry in (text_entry, entries[container_role]):
                entry["chars"] += len(block.text) - block.link_chars
        return (
            entry | {"story": content_hash, "headline": headline_hash}
            for entry in entries.values()
        )

    def main_text(self, template: Sequence[dict]) -> str:
        """Return the top-scoring slot's text, excluding template text and boilerplate. ``template`` may be empty."""
        static_tokens, slot_chars, record_roles = self._match(template)
        content_blocks = [
            block
            for block in self.prose
            if self._tag(block) == "h1" or self._token(block) not in static_tokens
        ]
        slot = self._best_slot(content_blocks, slot_chars)
        content_root = self._widen(slot, content_blocks)
        in_content = [False] * len(self.elements)
        while slot:
            record_roles.discard(self.elements[slot].role)
            slot = self.elements[slot].parent
        if self.elements[content_root].tag == "article":
            # Per the HTML standard, nested articles hold related content, such as comments.
            record_roles |= {
                element.role for element in self.elements if element.tag == "article"
            }
        for index, element in enumerate(self.elements[content_root:], content_root):
            in_content[index] = (
                index == content_root
                or in_content[element.parent]
                and element.role not in record_roles
            )
        selected = [
            block
            for block in content_blocks
            if in_content[block.element] and not self._is_link_list(block)
        ]
        if selected:
            selected += [
                block for block in self._header_titles() if in_content[block.element]
            ]
            selected.sort(key=lambda block: block.place)
        while len(selected) > 1 and self._heads_what_is_left_out(
            selected[-1], selected[-2], content_root
        ):
            selected.pop()
        if selected and all(self._tag(block) != "h1" for block in selected):
            preceding = (
                block for block in self.blocks if block.place < selected[0].place
            )
            selected[:0] = [
                block
                for block in preceding
                if self._is_title(block, content_root, in_content, static_tokens)
            ][-1:]
        return "\n\n".join(block.text for block in selected)

    def _match(
        self, template: Sequence[dict]
    ) -> tuple[set[int], dict[int, float], set[int]]:
        """Match the template's nested equivalence classes against this page.

        Returns the static text tokens, the mean non-template text length per role, and record roles (e.g. comments).
        """
        positions = {self._token(block): block.place for block in reversed(self.prose)}
        positions |= {
            element.role: element.place for element in reversed(self.elements)
        }
        matched_classes = {None}
        static_tokens = set()
        record_roles = set()
        chars = Counter()
        occurrences = {}
        tags = {element.role: element.tag for element in self.elements}
        for token_class in template:
            members = token_class["members"]
            if token_class.get("parent_class") not in matched_classes or any(
                member["token"] not in positions for member in members
            ):
                continue
            matched_classes.add(token_class["class_id"])
            if token_class["n_occurrences"] > token_class["n_pages"]:
                record_roles |= _find_record_roles(members, tags)
            member_positions = [positions[member["token"]] for member in members]
            tokens = {member["token"] for member in members}
            for i, member in enumerate(members):
                neighbor_positions = member_positions[max(i - 1, 0) : i + 2]
                if "holder" not in member:
                    chars[member["token"]] += member["chars"]
                    occurrences[member["token"]] = token_class["n_occurrences"]
                elif (
                    token_class["n_pages"] >= MIN_PAGES_IF_OWN_ELEMENT
                    if member["parent"] in tokens
                    else token_class["n_pages"] >= MIN_PAGES_OTHERWISE
                    and neighbor_positions == sorted(neighbor_positions)
                ):
                    static_tokens.add(member["token"])
                    chars[member["holder"]] -= member["chars"]
        return (
            static_tokens,
            {role: chars[role] / count for role, count in occurrences.items()},
            record_roles,
        )

    def _best_slot(
        self, content_blocks: list[Block], slot_chars: dict[int, float]
    ) -> int:
        """Return the best slot, scored by its role's mean text length across the host and on this page.

        Averaging scores a comment list like a single comment, and a short article by its slot's typical length.
        """
        container_chars, role_chars = Counter(), Counter()
        for block in content_blocks:
            container = self.holder[block.element]
            container_chars[container] += len(block.text) - block.link_chars
            role_chars[self.elements[container].role] += (
                len(block.text) - block.link_chars
            )
        headline_containers = {
            self.holder[block.element]
            for block in content_blocks
            if self._tag(block) == "h1"
        }

        def score_slot(index: int) -> tuple[float, int]:
            element = self.elements[index]
            page_mean = role_chars[element.role] / self.n_of_role[element.role]
            host_mean = slot_chars.get(element.role, _UNKNOWN_WEIGHT * page_mean)
            has_headline = (
                index in headline_containers
                or element.parent > 0
                and element.parent in headline_containers
            )
            n_signals = has_headline + (
                self.article[index] is not None or element.is_main
            )
            return (
                sqrt(host_mean * (page_mean + 1)) * _MARKED_WEIGHT**n_signals,
                container_chars[index],
            )

        return max(
            (
                index
                for index in sorted(set(self.holder))
                if not self.in_furniture[index]
            ),
            key=score_slot,
        )

    def _widen(self, slot: int, content_blocks: list[Block]) -> int:
        """Expand to the enclosing article if the slot is one of several sections or is nested among paragraphs."""
        if self.article[slot] is not None:
            return self.article[slot]
        chars = Counter()
        for block in content_blocks:
            chars[self.holder[block.element], self._tag(block)] += len(block.text)
        while slot:
            parent = self.elements[slot].parent
            outer_container = self.holder[parent]
            is_embedded = (
                outer_container and 10 * chars[outer_container, "p"] > chars[slot, "p"]
            )
            is_full_article = chars[slot, "h1"] and self.elements[slot].tag != "section"
            if (
                is_full_article
                or self.n_of_role[self.elements[slot].role] == 1
                and not is_embedded
            ):
                break
            slot = parent
        return slot

    def _unmask_wrappers(self) -> None:
        """Clear the boilerplate flag on containers that wrap the page, regardless of their names.

        A wrapper contains the main element, or the headline and most of the text. A form also qualifies if it
        contains nearly all the text, or contains other boilerplate and has only boilerplate outside it.
        """
        chars = [0] * len(self.elements)
        has_boilerplate = [False] * len(self.elements)
        has_main = [element.is_main for element in self.elements]
        has_headline = [element.tag == "h1" for element in self.elements]
        for block in self.blocks:
            chars[block.element] += len(block.text)
        has_content = [count > 0 for count in chars]
        for index in range(len(self.elements) - 1, 0, -1):
            element = self.elements[index]
            chars[element.parent] += chars[index]
            has_main[element.parent] |= has_main[index]
            has_headline[element.parent] |= has_headline[index]
            has_content[element.parent] |= (
                has_content[index] and not element.is_furniture
            )
            has_boilerplate[element.parent] |= (
                has_boilerplate[index] or element.is_furniture
            )
        for index, element in enumerate(self.elements):
            if element.is_furniture and (
                element.tag in LAYOUT_TAGS or element.tag == "form"
            ):
                is_wrapper = (
                    has_main[index]
                    or has_headline[index]
                    and 2 * chars[index] > chars[0]
                )
                if element.tag == "form" and not element.is_leaf:
                    is_wrapper |= (
                        chars[index] > 0.9 * chars[0]
                        or has_boilerplate[index]
                        and not has_content[0]
                    )
                element.is_furniture = not is_wrapper

    def _header_titles(self) -> list[Block]:
        """Return the highest-level heading of each header in an article. Bylines and the like remain boilerplate."""
        header_by_element = {}
        headings = defaultdict(list)
        for index, element in enumerate(self.elements[1:], 1):
            if not element.is_furniture:
                header_by_element[index] = header_by_element.get(element.parent)
            elif (
                element.is_header
                and self.article[index]
                and not self.in_furniture[element.parent]
            ):
                header_by_element[index] = index
        for block in self.blocks:
            if header_by_element.get(block.element) and self._tag(block) in HEADINGS:
                headings[header_by_element[block.element]].append(block)
        return [min(blocks, key=self._tag) for blocks in headings.values()]

    def _heads_what_is_left_out(
        self, last: Block, previous: Block, content_root: int
    ) -> bool:
        """Return whether the last block is an orphaned heading, the only block selected from a nested container."""
        parent = self.elements[last.element].parent
        return (
            self._tag(last) in HEADINGS - {"h1"}
            and parent != content_root
            and self.elements[parent].place > previous.place
        )

    def _is_link_list(self, block: Block) -> bool:
        tag = self._tag(block)
        max_link_chars = (0.5 if tag in LAYOUT_TAGS else 0.8) * len(block.text)
        return block.link_chars > max_link_chars and tag != "p" and tag not in HEADINGS

    def _is_title(
        self,
        block: Block,
        content_root: int,
        in_content: list[bool],
        static_tokens: set[int],
    ) -> bool:
        """Return whether the block is a headline, which may be in the article's header or just outside the slot."""
        is_near = (
            content_root > 0
            and in_content[block.element]
            or not self.in_furniture[block.element]
        )
        return (
            self._tag(block) == "h1"
            and is_near
            and self._token(block) not in static_tokens
        )

    def _tag(self, block: Block) -> str:
        return self.elements[block.element].tag

    def _token(self, block: Block) -> int:
        return hash_token(self.elements[block.element].role, block.text)


def _find_record_roles(members: Sequence[dict], tags: dict[int, str]) -> set[int]:
    """Return the roles in a repeating class that are multi-field records, not plain list items or titled sections.

    Unrelated subtrees can share an occurrence vector by chance, so each tree in the class is evaluated separately.
    """
    root_by_token = {}
    tags_by_root = defaultdict(list)
    for member in members:
        root = root_by_token[member["token"]] = root_by_token.get(
            member.get("parent"), member["token"]
        )
        tags_by_root[root].append(tags.get(member["token"]))
    return {
        root
        for root, tree_tags in tags_by_root.items()
        if len(tree_tags) >= 3
        and tree_tags[0] in ("div", "article", "li")
        and not {"h1", "h2", "h3"} & {*tree_tags}
    }
