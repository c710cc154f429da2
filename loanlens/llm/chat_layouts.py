"""Normalize chat, instruction and prompt records with mixed layouts to lists of (role, text).

A record's nested field paths are hashed into a schema fingerprint, which selects one of the
declared layouts. Paths are written like ``messages[].role``. Fields in no layout are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_prepend,
    coalesce,
    col,
    concat,
    flatten,
    is_variant_null,
    lit,
    map_entries,
    sort_array,
    struct,
    transform,
    try_variant_get,
    when,
    xxhash64,
)

from loanlens.llm.expressions import let

_PARAGRAPH_SEPARATOR = "\n\n"


def _variant_entries(value: Column, include_nulls: bool) -> Column:
    entries = coalesce(map_entries(value.try_cast("map<string, variant>")), array())
    return (
        entries
        if include_nulls
        else F.filter(entries, lambda e: ~is_variant_null(e["value"]))
    )


def _variant_items(value: Column) -> Column:
    return value.try_cast("array<variant>")


def field_paths(record: Column, depth: int, include_nulls: bool = True) -> Column:
    """Return the distinct field paths of a variant, up to ``depth`` levels of nested objects."""
    if depth == 1:
        return transform(
            _variant_entries(record, include_nulls), lambda entry: entry["key"]
        )

    def entry_paths(entry: Column) -> Column:
        items = _variant_items(entry["value"])
        prefix = concat(entry["key"], when(items.isNull(), ".").otherwise("[]."))
        children = coalesce(items, array(entry["value"]))
        child_paths = transform(
            children, lambda child: field_paths(child, depth - 1, include_nulls)
        )
        child_paths = transform(
            array_distinct(flatten(child_paths)), lambda path: concat(prefix, path)
        )
        return array_prepend(child_paths, entry["key"])

    return flatten(transform(_variant_entries(record, include_nulls), entry_paths))


def _extract_values(record: Column, path: str) -> Column:
    """Return all values at a path as an array of variants."""
    head, array_marker, rest = path.partition("[]")
    value = try_variant_get(record, f"$.{head}", "variant") if head else record
    if not array_marker:
        return array(value)
    nested = transform(
        _variant_items(value),
        lambda item: _extract_values(item, rest.removeprefix(".")),
    )
    return coalesce(flatten(nested), array())


def _extract_text(record: Column, paths: Sequence[str]) -> Column:
    """Join the non-empty values at ``paths`` as paragraphs, skipping arrays not expanded by ``[]``."""
    values = concat(*[_extract_values(record, path) for path in paths])
    texts = transform(
        values, lambda value: when(_variant_items(value).isNull(), value.cast("string"))
    )
    return array_join(F.filter(texts, lambda text: text != ""), _PARAGRAPH_SEPARATOR)


def _turn_struct(role: Column, text: Column) -> Column:
    return struct(role.alias("role"), text.alias("text"))


@dataclass(frozen=True)
class FieldMapping:
    """Maps the ``text`` path, followed by any ``more`` paths, to one turn with a fixed role."""

    role: str
    text: str
    more: tuple[str, ...] = ()
    optional: bool = False  # if True, omit the turn when its text is empty

    def paths(self) -> dict[str, bool]:
        """Return each source path and whether it is required."""
        return {self.text: not self.optional} | dict.fromkeys(self.more, False)

    def turns(self, record: Column) -> Column:
        """Extract the turns from a record."""
        turns = array(
            _turn_struct(lit(self.role), _extract_text(record, [self.text, *self.more]))
        )
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class MessagesMapping:
    """Maps each object at ``each`` (the record itself if empty) to a turn, using relative paths."""

    each: str
    role: str
    text: str
    more: tuple[str, ...] = ()
    role_names: Mapping[str, str] = field(default_factory=dict)

    def paths(self) -> dict[str, bool]:
        """Return each source path and whether it is required."""
        relative_paths = {self.role: True, self.text: True} | dict.fromkeys(
            self.more, False
        )
        return {
            f"{self.each}.{path}".lstrip("."): required
            for path, required in relative_paths.items()
        }

    def turns(self, record: Column) -> Column:
        """Extract the turns from a record."""

        def to_turn(message: Column) -> Column:
            role = raw_role = _extract_text(message, [self.role])
            for source_role, canonical_role in self.role_names.items():
                role = when(raw_role == source_role, canonical_role).otherwise(role)
            return _turn_struct(role, _extract_text(message, [self.text, *self.more]))

        return transform(_extract_values(record, self.each), to_turn)


Layout = Sequence[FieldMapping | MessagesMapping]

_SYSTEM_FIELD = FieldMapping("system", "system", optional=True)
LAYOUTS: Mapping[str, Layout] = {
    "single_turn": [MessagesMapping("", "role", "text")],
    "messages": [
        _SYSTEM_FIELD,
        MessagesMapping("messages[]", "role", "content", more=("content[].text",)),
    ],
    "from_value": [
        _SYSTEM_FIELD,
        MessagesMapping(
            "conversations[]",
            "from",
            "value",
            (),
            {"human": "user", "gpt": "assistant"},
        ),
    ],
    "instruction": [
        _SYSTEM_FIELD,
        FieldMapping("user", "instruction", more=("input",)),
        FieldMapping("assistant", "output"),
    ],
    "prompt_completion": [
        _SYSTEM_FIELD,
        FieldMapping("user", "prompt"),
        FieldMapping("assistant", "completion"),
    ],
    "prompt_response": [
        _SYSTEM_FIELD,
        FieldMapping("user", "prompt"),
        FieldMapping("assistant", "response"),
    ],
    "question_answer": [
        _SYSTEM_FIELD,
        FieldMapping("user", "question"),
        FieldMapping("assistant", "answer"),
    ],
}


def _get_layout_paths(layout: Layout) -> dict[str, bool]:
    return {
        path: required
        for mapping in layout
        for path, required in mapping.paths().items()
    }


def _schema_fingerprint(paths: Column) -> Column:
    return xxhash64(array_join(sort_array(paths), "\n"))


def _layout_fingerprints(layout: Layout) -> Iterator[Column]:
    """Yield a fingerprint for each combination of the layout's optional paths."""
    paths = _get_layout_paths(layout)
    optional_paths = [path for path, required in paths.items() if not required]
    for size in range(len(optional_paths) + 1):
        for omitted in combinations(optional_paths, size):
            yield _schema_fingerprint(
                lit([path for path in paths if path not in omitted])
            )


def normalize_turns(
    df: DataFrame, record: Column, layouts: Mapping[str, Layout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``turn``, ``fingerprint``, ``layout`` and ``turns`` for each row.

    ``record`` is a variant: ``try_parse_json`` of a JSON line, or ``to_variant_object`` of typed
    columns. If a conversation spans several rows, the ``turn`` column orders them. A null role or
    text becomes an empty string. Records that are null, or have the fields of no layout or of
    several, are retained with null ``layout`` and ``turns``.

    In a typed table with mixed layouts, every row has every field. Matching therefore falls back
    to the non-null fields when a record's full set of fields matches no layout.
    """
    known_paths = sorted(
        {path for layout in layouts.values() for path in _get_layout_paths(layout)}
    )
    turn_index = col("turn") if "turn" in df.columns else lit(0)
    records = df.select(
        "conv_id", turn_index.cast("long").alias("turn"), record.alias("record")
    )
    depth = 1 + max(path.count(".") for path in known_paths)
    full_fingerprint, non_null_fingerprint = (
        _schema_fingerprint(
            array_intersect(
                field_paths(col("record"), depth, include_nulls), lit(known_paths)
            )
        )
        for include_nulls in (True, False)
    )
    fingerprints_by_layout = {
        name: list(_layout_fingerprints(layout)) for name, layout in layouts.items()
    }
    known_fingerprints = list(chain.from_iterable(fingerprints_by_layout.values()))
    fingerprint = coalesce(
        let(full_fingerprint, lambda fp: when(fp.isin(known_fingerprints), fp)),
        non_null_fingerprint,
    )
    layout_cases, turns_cases = [], []
    for name, layout in layouts.items():
        matches = col("fingerprint").isin(fingerprints_by_layout[name])
        layout_cases.append(when(matches, name))
        turns_cases.append(
            when(matches, concat(*[mapping.turns(col("record")) for mapping in layout]))
        )
    return records.withColumn("fingerprint", fingerprint).select(
        "conv_id",
        "turn",
        "fingerprint",
        coalesce(*layout_cases).alias("layout"),
        coalesce(*turns_cases).alias("turns"),
    )
