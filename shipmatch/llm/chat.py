"""Convert conversations in various layouts to training text with a loss mask, using only DataFrame functions.

The nested field paths of a table, or of a single JSON record, are hashed to a schema fingerprint. The fingerprint
selects one of the ``LAYOUTS``, which maps the input to canonical turns: ``conv_id``, ``turn``, ``role`` and ``text``.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    exists,
    floor,
    from_json,
    inline,
    length,
    lit,
    lower,
    nullif,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    substr,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shipmatch.llm.corpus import broadcast_if_small, expand_struct
from shipmatch.operators.joins import lookup
from shipmatch.scratch import materialize

TURNS_PER_SEGMENT = 64
# Maps dataset-specific role names to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "prompter": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


def _build_turn(position: Column, role: Column, text: Column) -> Column:
    fields = position.try_cast("long"), role.cast("string"), text.cast("string")
    return F.struct(
        *(field.alias(name) for field, name in zip(fields, ("turn", "role", "text")))
    )


def _get_nested_field(record: Column, path: str) -> Column:
    return reduce(lambda struct, name: struct[name], path.split("."), record)


@dataclass(frozen=True)
class FixedTurnsLayout:
    """A layout with the same turns in every record. Each turn is declared as a role followed by its text fields."""

    roles_and_fields: tuple[tuple[str, ...], ...]

    def paths(self) -> set[str]:
        return {path for _, *paths in self.roles_and_fields for path in paths}

    def turns(self, record: Column) -> Column:
        def concat_fields(paths: Sequence[str]) -> Column:
            return concat_ws(
                "\n\n",
                *(
                    nullif(_get_nested_field(record, path).cast("string"), lit(""))
                    for path in paths
                ),
            )

        indexed_turns = enumerate(self.roles_and_fields)
        return F.array(
            *(
                _build_turn(lit(index), lit(role), concat_fields(paths))
                for index, (role, *paths) in indexed_turns
            )
        )


@dataclass(frozen=True)
class MessageListLayout:
    """A layout with an array of messages, each with a role field and a text field."""

    array: str
    role: str
    text: str

    def paths(self) -> set[str]:
        return {f"{self.array}[].{self.role}", f"{self.array}[].{self.text}"}

    def turns(self, record: Column) -> Column:
        alias_map = create_map(
            *(lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )

        def message_to_turn(message: Column, position: Column) -> Column:
            role = lower(_get_nested_field(message, self.role))
            return _build_turn(
                position,
                coalesce(alias_map[role], role),
                _get_nested_field(message, self.text),
            )

        return transform(_get_nested_field(record, self.array), message_to_turn)


@dataclass(frozen=True)
class TurnPerRowLayout:
    """A layout with one record per turn."""

    position: str
    role: str
    text: str

    def paths(self) -> set[str]:
        return {self.position, self.role, self.text}

    def turns(self, record: Column) -> Column:
        return F.array(
            _build_turn(
                *(
                    _get_nested_field(record, path)
                    for path in (self.position, self.role, self.text)
                )
            )
        )


Layout = FixedTurnsLayout | MessageListLayout | TurnPerRowLayout
LAYOUTS: tuple[Layout, ...] = (
    TurnPerRowLayout("turn", "role", "text"),
    MessageListLayout("messages", "role", "content"),
    MessageListLayout("conversations", "from", "value"),
    FixedTurnsLayout((("user", "prompt"), ("assistant", "completion"))),
    FixedTurnsLayout((("user", "prompt"), ("assistant", "response"))),
    FixedTurnsLayout(
        (("system", "system"), ("user", "prompt"), ("assistant", "response"))
    ),
    FixedTurnsLayout((("user", "question"), ("assistant", "answer"))),
    FixedTurnsLayout((("user", "instruction"), ("assistant", "output"))),
    FixedTurnsLayout((("user", "instruction", "input"), ("assistant", "output"))),
    FixedTurnsLayout((("user", "instruction", "context"), ("assistant", "response"))),
)


def iter_field_paths(data_type: DataType, path: str = "") -> Iterator[str]:
    """Yield the lowercase path of each leaf field in a schema, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from iter_field_paths(field.dataType, f"{path}.{field.name.lower()}")
    elif isinstance(data_type, ArrayType):
        yield from iter_field_paths(data_type.elementType, f"{path}[]")
    else:
        yield path.removeprefix(".")


def fingerprint(paths: Iterable[str]) -> str:
    """Return an order-independent hash of a set of field paths."""
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def _known_paths(layouts: Sequence[Layout]) -> set[str]:
    return set().union(*(layout.paths() for layout in layouts))


def normalize_turns(
    df: DataFrame, id_column: str = "conv_id", layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert a DataFrame in any of the given layouts to canonical turns.

    The fingerprint excludes fields that no layout uses, so extra columns and column order do not matter. If extra
    columns share names with fields of other layouts, the matching layout with the most fields is used, with ties
    broken by declaration order. Raises ``ValueError`` if no layout matches.
    """
    paths = _known_paths(layouts).intersection(iter_field_paths(df.schema))
    layouts_by_fingerprint = {fingerprint(layout.paths()): layout for layout in layouts}
    if fingerprint(paths) not in layouts_by_fingerprint:
        paths = max(
            (layout.paths() for layout in layouts if layout.paths() < paths),
            key=len,
            default=paths,
        )
    if (layout := layouts_by_fingerprint.get(fingerprint(paths))) is None:
        raise ValueError(f"No layout has the fields {sorted(paths)}.")
    records_df = df.select(
        col(id_column).alias("conv_id"), F.struct("*").alias("record")
    )
    return records_df.select("conv_id", inline(layout.turns(col("record"))))


def _build_schema_from_paths(paths: Iterable[str]) -> DataType:
    """Build a nested schema with a string field at each path."""
    subpaths_by_field: dict[str, list[str]] = {}
    for path in sorted(filter(None, paths)):
        name, _, subpath = path.partition(".")
        subpaths_by_field.setdefault(name, []).append(subpath)
    schema = StructType()
    for name, subpaths in subpaths_by_field.items():
        schema.add(
            name.removesuffix("[]"),
            (
                ArrayType(_build_schema_from_paths(subpaths))
                if name.endswith("[]")
                else _build_schema_from_paths(subpaths)
            ),
        )
    return schema if subpaths_by_field else StringType()


def _has_field(record: Column, path: str) -> Column:
    array_path, _, subpath = path.partition("[].")
    return (
        exists(
            _get_nested_field(record, array_path),
            lambda element: _has_field(element, subpath),
        )
        if subpath
        else _get_nested_field(record, path).isNotNull()
    )


def parse_records(json_df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Parse a ``json`` column whose layout may vary from row to row.

    Adds ``fingerprint``, a hash of the paths of the record's known non-null fields, and ``turns``, an array that
    ``inline`` expands to canonical turns. If extra fields produce an unknown fingerprint, the matching layout with
    the most fields is used, with ties broken by declaration order. ``turns`` is null if no layout matches or the
    record is not valid JSON.
    """
    paths = sorted(_known_paths(layouts))
    wrapped_df = json_df.select(
        F.struct("*").dropFields("fingerprint", "turns").alias("line"), "json"
    )
    parsed_df = expand_struct(
        wrapped_df,
        F.struct(from_json("json", _build_schema_from_paths(paths)).alias("record")),
    )
    record = col("record")
    record_fingerprint = sha2(
        concat_ws(",", *(when(_has_field(record, path), path) for path in paths)), 256
    )
    path_sets_by_size = sorted(
        (layout.paths() for layout in layouts), key=len, reverse=True
    )
    layout_matches = (
        when(
            reduce(and_, (_has_field(record, path) for path in path_set)),
            fingerprint(path_set),
        )
        for path_set in path_sets_by_size
    )
    turn_candidates = (
        when(col("layout") == fingerprint(layout.paths()), layout.turns(record))
        for layout in layouts
    )
    matched_df = parsed_df.withColumns(
        {"fingerprint": record_fingerprint, "layout": coalesce(*layout_matches)}
    )
    return matched_df.select(
        "line.*", "fingerprint", coalesce(*turn_candidates).alias("turns")
    )


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``opening``, role, ``divider``, text and ``closing``.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first character of each
    delimiter and each ``reserved`` string, which a tokenizer may also treat as a control token.
    """

    opening: str = "<s>"
    divider: str = "<|text|>"
    closing: str = "</s>"
    reserved: tuple[str, ...] = (
        "[INST]",
        "[/INST]",
        "<<SYS>>",
        "<</SYS>>",
        "<|endoftext|>",
    )
    trained_roles: tuple[str, ...] = ("assistant",)

    def escape(self, text: Column) -> Column:
        control_tokens = (self.opening, self.divider, self.closing, *self.reserved)
        first_char_pattern = "|".join(
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        return regexp_replace(
            coalesce(text, lit("")), rf"\\|{first_char_pattern}", r"$0\\"
        )

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")


def _segment_index() -> Column:
    return (
        floor(col("turn").cast("decimal(20)") / TURNS_PER_SEGMENT)
        .cast("long")
        .alias("segment")
    )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render canonical turns as one row per ``conv_id`` and ``segment``, with ``formatted`` text and a ``loss_mask``.

    A segment spans ``TURNS_PER_SEGMENT`` turn numbers, so long conversations are distributed across tasks. The full
    text is the concatenation of the segments in order. The mask locates the escaped text of each trained role's turn
    by ``start`` (zero-based within the segment) and ``length``, both in code points.

    Null roles and texts are treated as empty strings. Null turn numbers sort first, ties are broken by role and then
    text, and duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Other
    columns are ignored.
    """
    role, text = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    header = concat(
        lit(template.opening), template.escape(col("role")), lit(template.divider)
    )
    segmented_df = turns_df.select(
        "conv_id", _segment_index(), "turn", role, text
    ).repartition("conv_id", "segment")
    segmented_df = segmented_df.withColumns(
        {"head": header, "body": template.escape(col("text"))}
    )

    preceding_window = Window.partitionBy("conv_id", "segment").orderBy(
        "turn", "role", "text"
    )
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    rendered_turn = concat("head", "body", lit(template.closing))
    with_offsets_df = segmented_df.withColumn(
        "offset", coalesce(F.sum(length(rendered_turn)).over(preceding_window), lit(0))
    )
    span = F.struct(
        (col("offset") + length("head")).alias("start"),
        length("body").cast("long").alias("length"),
    )
    sorted_turns = sort_array(
        collect_list(F.struct("offset", rendered_turn.alias("text")))
    )
    return with_offsets_df.groupBy("conv_id", "segment").agg(
        array_join(sorted_turns["text"], "").alias("formatted"),
        sort_array(
            collect_list(when(col("role").isin(*template.trained_roles), span))
        ).alias("loss_mask"),
    )


def parse_formatted_segments(
    segments_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Add the ``turns`` parsed from each ``formatted`` text, and the unescaped ``loss_text`` its mask selects."""

    def parse_turn(turn: Column) -> Column:
        parts = split(
            substr(turn, lit(len(template.opening) + 1)), re.escape(template.divider), 2
        )
        return F.struct(
            template.unescape(parts[0]).alias("role"),
            template.unescape(parts[1]).alias("text"),
        )

    def extract_span_text(span: Column) -> Column:
        return template.unescape(substr("formatted", span["start"] + 1, span["length"]))

    turns = transform(
        array_remove(split("formatted", re.escape(template.closing)), ""), parse_turn
    )
    return segments_df.withColumns(
        {
            "turns": turns,
            "loss_text": array_join(transform("loss_mask", extract_span_text), ""),
        }
    )


def _summarize_segments(turns_df: DataFrame) -> DataFrame:
    """Format the turns and parse them back, returning ``lines``, ``loss_text`` and counts for each segment."""
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    return parse_formatted_segments(format_turns(turns_df)).select(
        "conv_id",
        "segment",
        array_join(lines, "").alias("lines"),
        "loss_text",
        size("turns").cast("long").alias("n_turns"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _concat_segments(summaries_df: DataFrame) -> DataFrame:
    """Aggregate segment summaries into one row per conversation."""
    sorted_segments = sort_array(
        collect_list(F.struct("segment", "lines", "loss_text"))
    )
    texts = (
        array_join(sorted_segments[name], "").alias(name)
        for name in ("lines", "loss_text")
    )
    counts = (F.sum(name).alias(name) for name in ("n_turns", "formatted_chars"))
    return summaries_df.groupBy("conv_id").agg(*texts, *counts)


def conversation_digests(df: DataFrame) -> DataFrame:
    """Format conversations in any layout, parse the output back, and return counts and digests per conversation.

    A digest requires the full text in one row. Single-segment conversations are hashed in the partition where they
    are formatted. Only multi-segment conversations, identified from turn numbers alone, are shuffled again to
    concatenate their segments.
    """
    turns_df = normalize_turns(df)
    segment_counts_df = (
        turns_df.select("conv_id", _segment_index())
        .distinct()
        .groupBy("conv_id")
        .count()
    )
    multi_segment_ids_df = broadcast_if_small(
        materialize(segment_counts_df.filter("count > 1").select("conv_id"))
    )
    single_segment_df, multi_segment_df = (
        _summarize_segments(lookup(turns_df, multi_segment_ids_df, ["conv_id"], how))
        for how in ("left_anti", "left_semi")
    )
    conversations_df = single_segment_df.drop("segment").unionByName(
        _concat_segments(multi_segment_df)
    )
    return conversations_df.select(
        "conv_id",
        "n_turns",
        sha2("lines", 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
