"""Render conversations as training texts that are verified to parse back to the original turns.

The grammar is ``(opening role "\\n" text closing "\\n")*``, where neither role nor text contains a
marker and the role contains no newline. Ambiguous content is escaped with a numeric character
reference, such as ``&#60;/turn>``. Everything is implemented with column expressions.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    flatten,
    floor,
    forall,
    get,
    length,
    lit,
    raise_error,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from shelfline.llm.documents import sanitize_text

_ESCAPE = "&"


def _escape_control_token(token: str) -> str:
    return f"{_ESCAPE}#{ord(token[0])};{token[1:]}"


def _escape_text(text: Column, control_tokens: list[str]) -> Column:
    for token in control_tokens:
        text = replace(text, lit(token), lit(_escape_control_token(token)))
    return text


def _build_turn(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class ChatTemplate:
    """The markers that delimit a turn, and the roles whose text counts towards the loss."""

    opening: str = "<turn>"
    closing: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def header(self, turn: Column) -> Column:
        """Return a turn's header: the opening marker, the role and a newline."""
        return concat(lit(self.opening), turn["role"], lit("\n"))

    def render(self, turn: Column) -> Column:
        """Render one turn whose role and text are already escaped."""
        return concat(self.header(turn), turn["text"], lit(f"{self.closing}\n"))

    def unescape(self, text: Column) -> Column:
        """Restore an escaped role or text to its original value."""
        for character in dict.fromkeys(
            [self.opening[0], self.closing[0], "\n", _ESCAPE]
        ):
            text = replace(text, lit(_escape_control_token(character)), lit(character))
        return text

    def split(self, formatted: Column) -> Column:
        """Split rendered text into turns without unescaping. Return null if it is malformed."""
        parts = F.split(formatted, re.escape(f"{self.closing}\n"))
        bodies = F.slice(parts, 1, size(parts) - 1)

        def strip_opening(body: Column) -> Column:
            return substr(body, lit(len(self.opening) + 1))

        def is_valid_turn(body: Column) -> Column:
            has_marker = strip_opening(body).contains(self.opening) | body.contains(
                self.closing
            )
            return (
                body.startswith(self.opening)
                & strip_opening(body).contains("\n")
                & ~has_marker
            )

        def parse_turn(body: Column) -> Column:
            role = substring_index(strip_opening(body), "\n", 1)
            return _build_turn(role, substr(strip_opening(body), length(role) + 2))

        is_valid = (element_at(parts, -1) == "") & forall(bodies, is_valid_turn)
        return when(is_valid, transform(bodies, parse_turn))

    def parse(self, formatted: Column) -> Column:
        """Return each turn's unescaped ``role`` and ``text``, or null if the input is malformed."""
        return transform(
            self.split(formatted),
            lambda turn: _build_turn(
                self.unescape(turn["role"]), self.unescape(turn["text"])
            ),
        )

    def segments(self, formatted: Column) -> Column:
        """Return the loss mask as consecutive ``text`` segments, each with a ``trained`` flag."""

        def build_segment(text: Column, is_trained: Column) -> Column:
            return struct(text.alias("text"), is_trained.alias("trained"))

        def turn_to_segments(turn: Column) -> Column:
            return array(
                build_segment(self.header(turn), lit(False)),
                build_segment(
                    turn["text"], self.unescape(turn["role"]).isin(*self.trained_roles)
                ),
                build_segment(lit(f"{self.closing}\n"), lit(False)),
            )

        return flatten(transform(self.split(formatted), turn_to_segments))

    def safe_turn(self, role: Column, text: Column) -> Column:
        """Return the turn with the least escaping that survives a render/parse round trip.

        Tries no escaping first, then escaping the markers, then also escaping every ``&``.
        """
        markers = [self.opening, self.closing]
        candidates = [_build_turn(role, text)] + [
            _build_turn(_escape_text(role, [*tokens, "\n"]), _escape_text(text, tokens))
            for tokens in (markers, [_ESCAPE, *markers])
        ]

        def round_trips(candidate: Column) -> Column:
            return self.parse(self.render(candidate)) == array(_build_turn(role, text))

        valid = (
            get(F.filter(array(candidate), round_trips), 0) for candidate in candidates
        )
        return coalesce(*valid, raise_error("the template's markers cannot be escaped"))


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    Returns ``conv_id``, ``part``, the ``formatted`` text, its loss mask ``segments``, and
    ``round_trip_ok``, which is true if the full text parses back to the source turns.

    Turns are escaped per row, before the only shuffle. By default each conversation is aggregated
    into one row, with part 0. If conversations may be too large for that, ``turns_per_part`` splits
    them by turn number into parts that are rendered in parallel and concatenate to the full text.

    Turns are ordered by ``turn`` (nulls last), with ties broken by role and text. Duplicate rows
    are retained. A null role or text is treated as empty, and rows with a null ``conv_id`` form one
    conversation. Text is never truncated, and empty input returns no rows.
    """
    role = sanitize_text("role")
    text = sanitize_text("text")
    entry = struct(
        col("turn").isNull().alias("is_unnumbered"),
        "turn",
        template.safe_turn(role, text).alias("safe"),
        xxhash64(role, text).alias("source_hash"),
    )
    part = (
        floor(col("turn") / turns_per_part) if turns_per_part else lit(0).cast("long")
    )
    entries = col("entries")
    formatted = col("formatted")
    parsed_hashes = transform(
        template.parse(formatted), lambda t: xxhash64(t["role"], t["text"])
    )
    return (
        turns.select("conv_id", part.alias("part"), entry.alias("entry"))
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("entry")).alias("entries"))
        .withColumn(
            "formatted", concat_ws("", transform(entries["safe"], template.render))
        )
        .select(
            "conv_id",
            "part",
            "formatted",
            template.segments(formatted).alias("segments"),
            parsed_hashes.eqNullSafe(entries["source_hash"]).alias("round_trip_ok"),
        )
    )


def compute_round_trip_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Compute sizes and SHA-256 digests of the content parsed from formatted conversations.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text selected by the loss mask.
    """
    trained_segments = F.filter("segments", lambda segment: segment["trained"])
    lines = transform("turns", lambda t: concat_ws("\n", t["role"], t["text"], lit("")))
    return chats.select(
        "conv_id",
        "formatted",
        "round_trip_ok",
        template.parse(col("formatted")).alias("turns"),
        concat_ws("", transform(trained_segments["text"], template.unescape)).alias(
            "loss_text"
        ),
    ).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(concat_ws("", lines), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
        "round_trip_ok",
    )
