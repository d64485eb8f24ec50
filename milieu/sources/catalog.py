"""Parse resource cards from the stored HTML pages of a download portal."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from html.parser import HTMLParser
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milieu.functions.clock import parse_french_date, timestamp_ntz_literal

# CSS classes that identify a card and its download link.
CARD_CLASSES = frozenset({"border", "border-gray-default", "overflow-auto"})
LINK_CLASS = "matomo_download"
# Cards that contain these keywords are per-department extracts or notices, not sample archives.
EXCLUDED_KEYWORDS = ("dept", ".pdf")
# Default start date for the initial load.
FIRST_LOAD_SINCE = datetime(2020, 9, 1)

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_PARAGRAPH_CLOSING_TAGS = frozenset(
    "div h1 h2 h3 h4 h5 h6 ol p section table ul".split()
)


class _Card:
    def __init__(self, depth: int) -> None:
        self.depth = depth
        self.children: list[list[str]] = []
        self.links: list[str | None] = []

    def as_row(self) -> tuple[list[str], str | None]:
        lines = (" ".join("".join(text_nodes).split()) for text_nodes in self.children)
        return [line for line in lines if line], next(iter(self.links), None)


class _CardParser(HTMLParser):
    """HTML parser that collects each card's download links and the text of its child elements."""

    def __init__(self) -> None:
        super().__init__()
        self.cards: list[_Card] = []
        self._open_cards: list[_Card] = []
        self._open_tags: list[str] = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _PARAGRAPH_CLOSING_TAGS and self._open_tags[-1:] == ["p"]:
            self.handle_endtag("p")
        if tag in _VOID_TAGS:
            return
        attributes = dict(reversed(attrs))
        classes = (attributes.get("class") or "").split()
        for card in self._open_cards:
            if len(self._open_tags) == card.depth:
                card.children.append([])
            if tag == "a" and LINK_CLASS in classes:
                card.links.append(attributes.get("href"))
        self._open_tags.append(tag)
        if tag == "div" and CARD_CLASSES.issubset(classes):
            self.cards.append(_Card(len(self._open_tags)))
            self._open_cards.append(self.cards[-1])

    def handle_endtag(self, tag: str) -> None:
        if tag in self._open_tags:
            while self._open_tags.pop() != tag:
                pass
            self._open_cards = [
                c for c in self._open_cards if c.depth <= len(self._open_tags)
            ]

    def handle_data(self, data: str) -> None:
        for card in self._open_cards:
            if len(self._open_tags) > card.depth:
                card.children[-1].append(data)


def _parse_page_cards(html: str) -> list[tuple]:
    parser = _CardParser()
    parser.feed(html)
    parser.close()
    return [card.as_row() for card in parser.cards]


def _parse_cards_batch(pages: pd.Series) -> pd.Series:
    return pages.fillna("").map(_parse_page_cards)


def parse_cards(pages: DataFrame) -> DataFrame:
    """Return one row per card: ``page_id, pos, title, card_text, href, updated, page_url``.

    The date is parsed from the fifth to seventh words of the second line, as in
    "Fichier revu ici le 2 août 2025".
    """
    cards_udf = F.pandas_udf(
        _parse_cards_batch, "array<struct<lines: array<string>, href: string>>"
    )
    date_tokens = F.slice(F.split(F.get("card.lines", 1), " "), 5, 3)
    return pages.select(
        "page_id", "url", F.posexplode(cards_udf("html")).alias("pos", "card")
    ).select(
        "page_id",
        "pos",
        F.get("card.lines", 0).alias("title"),
        F.array_join("card.lines", "\n").alias("card_text"),
        "card.href",
        parse_french_date(date_tokens).alias("updated"),
        F.col("url").alias("page_url"),
    )


def is_excluded() -> Column:
    """Return whether a card's text contains any of ``EXCLUDED_KEYWORDS``."""
    return reduce(or_, map(F.col("card_text").contains, EXCLUDED_KEYWORDS))


def filter_eligible_cards(cards: DataFrame) -> DataFrame:
    """Return the cards that have a link and contain no excluded keyword."""
    return cards.where(~is_excluded()).dropna(subset="href")


def get_links_since(
    cards: DataFrame, since: datetime | str = FIRST_LOAD_SINCE
) -> DataFrame:
    """Return one row per link from the eligible cards whose date, at midnight, is after ``since``.

    ``title`` and ``page_url`` come from the link's last card, ordered by page and position.
    """
    return (
        filter_eligible_cards(cards)
        .where(F.col("updated").cast("timestamp_ntz") > timestamp_ntz_literal(since))
        .groupBy("href")
        .agg(
            F.max_by("title", F.struct("page_id", "pos")).alias("title"),
            F.max("updated").alias("updated"),
            F.count("*").alias("cards"),
            F.max_by("page_url", F.struct("page_id", "pos")).alias("page_url"),
        )
    )
