"""Normalise chat records of different layouts into canonical turns. Everything runs in the JVM.

A record is a JSON object. Its schema fingerprint is a hash of its nested field paths, such as
``messages[].role``, and selects the :class:`Layout` used to extract its turns. Only paths that some layout
reads are hashed, so metadata, field order and list lengths do not affect the fingerprint.

A record that is null, invalid JSON, too large for Spark to parse, or of an unknown layout gets a null layout and
no turns. A null role or text is treated as empty. Each row is mapped independently, and other columns pass
through unless a result column of the same name replaces them.
"""

import hashlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    create_map,
    flatten,
    lit,
    map_entries,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shoptrail.llm.columns import eval_once, null_to_empty, unpack_row, pack_row

MAX_DEPTH = 5


@dataclass(frozen=True)
class TurnSpec:
    """Field mapping for a turn: its ``text`` path and either a ``role_path`` or a fixed ``role``.

    If ``each`` is set, paths are relative to each item of that list. Any text at ``context`` is appended
    after a blank line. An ``optional`` turn is omitted if its text is missing or empty.
    """

    text: str
    role: str = ""
    role_path: str | None = None
    each: str | None = None
    context: str | None = None
    optional: bool = False

    def paths(self) -> dict[str, bool]:
        """Map each path that the turn reads to whether it is optional."""
        prefix = f"{self.each}[]." if self.each else ""
        relative_paths = {
            self.text: self.optional,
            self.role_path: self.optional,
            self.context: True,
        }
        return {
            prefix + path: is_optional
            for path, is_optional in relative_paths.items()
            if path
        }


@dataclass(frozen=True)
class Layout:
    """A named list of turn specs, with a mapping from role aliases to canonical role names."""

    name: str
    turns: tuple[TurnSpec, ...]
    roles: Mapping[str, str] = field(default_factory=dict)

    def fingerprints(self) -> Iterator[str]:
        """Yield this layout's schema fingerprint for every combination of its optional fields."""
        paths = {
            path: is_optional
            for turn in self.turns
            for path, is_optional in turn.paths().items()
        }
        optional_paths = [path for path, is_optional in paths.items() if is_optional]
        for count in range(len(optional_paths) + 1):
            for omitted in combinations(optional_paths, count):
                yield hashlib.sha256(
                    "\n".join(sorted(paths.keys() - omitted)).encode()
                ).hexdigest()


_SYSTEM_TURN = TurnSpec("system", "system", optional=True)
LAYOUTS = (
    Layout(
        "prompt_completion",
        (_SYSTEM_TURN, TurnSpec("prompt", "user"), TurnSpec("completion", "assistant")),
    ),
    Layout(
        "instruction",
        (
            _SYSTEM_TURN,
            TurnSpec("instruction", "user", context="input"),
            TurnSpec("output", "assistant"),
        ),
    ),
    Layout(
        "messages",
        (_SYSTEM_TURN, TurnSpec("content", role_path="role", each="messages")),
    ),
    Layout(
        "speakers",
        (_SYSTEM_TURN, TurnSpec("value", role_path="from", each="conversations")),
        {"human": "user", "gpt": "assistant", "bot": "assistant"},
    ),
    Layout(
        "authored_message",
        (TurnSpec("message.content.text", role_path="message.author.role"),),
    ),
    Layout("single_turn", (TurnSpec("text", role_path="role"),)),
)


def with_turns(records: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the ``layout`` of each JSON ``record`` and its ``turns``, an array of ``role`` and ``text`` structs."""
    layout_names: dict[str, str] = {}
    for layout in layouts:
        for fingerprint in layout.fingerprints():
            if layout_names.setdefault(fingerprint, layout.name) != layout.name:
                raise ValueError(
                    f"the layouts {layout_names[fingerprint]} and {layout.name} cannot be told apart"
                )
    known_paths = sorted(
        {path for layout in layouts for turn in layout.turns for path in turn.paths()}
    )
    fingerprint = _schema_fingerprint(
        array_intersect(lit(known_paths), field_paths(col("value")))
    )
    matched_layout = create_map(
        *(lit(item) for pair in layout_names.items() for item in pair)
    )[fingerprint]

    branches = (
        when(col("layout") == layout.name, _extract_turns(col("value"), layout))
        for layout in layouts
    )
    parsed = records.select(
        pack_row(), try_parse_json("record").alias("value")
    ).withColumn("layout", matched_layout)
    turns = coalesce(*branches, array()).alias("turns")
    return parsed.select(*unpack_row(records, ["layout", "turns"]), "layout", turns)


def count_records_by_layout(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Count ``records`` by field ``paths`` and ``layout``. A null layout means that a mapping is missing."""
    paths = field_paths(try_parse_json("record")).alias("paths")
    return (
        with_turns(records, layouts)
        .groupBy(paths, "layout")
        .agg(F.count("*").alias("records"))
    )


def field_paths(value: Column) -> Column:
    """Return the sorted distinct leaf paths of a variant, truncated at ``MAX_DEPTH`` levels of objects and lists."""

    def leaf_paths(node: Column, path: Column, depth: int) -> Column:
        if not depth:
            return array(path)
        fields = map_entries(node.try_cast("map<string, variant>"))
        children = coalesce(
            transform(
                fields,
                lambda entry: _path_node_struct(
                    concat(path, lit("."), entry.key), entry.value
                ),
            ),
            transform(
                node.try_cast("array<variant>"),
                lambda item: _path_node_struct(concat(path, lit("[]")), item),
            ),
        )
        leaves = transform(
            children, lambda child: leaf_paths(child.node, child.path, depth - 1)
        )
        return coalesce(flatten(leaves), array(path))

    paths = array_distinct(leaf_paths(value, lit(""), MAX_DEPTH))
    return sort_array(transform(paths, lambda path: regexp_replace(path, r"^\.", "")))


def _path_node_struct(path: Column, node: Column) -> Column:
    return struct(path.alias("path"), node.alias("node"))


def _schema_fingerprint(paths: Column) -> Column:
    return sha2(array_join(sort_array(paths), "\n"), 256)


def _extract_turns(record: Column, layout: Layout) -> Column:
    def normalise_role(role: Column) -> Column:
        return coalesce(
            *(when(role == alias, name) for alias, name in layout.roles.items()), role
        )

    def extract_spec_turns(spec: TurnSpec) -> Column:
        def build_turn(item: Column) -> Column:
            role = (
                eval_once(_extract_string(item, spec.role_path), normalise_role)
                if spec.role_path
                else lit(spec.role)
            )
            text = _extract_string(item, spec.text)
            if spec.context:
                context = _extract_string(item, spec.context)
                text = concat_ws("\n\n", text, when(context != "", context))
            return struct(role.alias("role"), text.alias("text"))

        items = (
            try_variant_get(record, f"$.{spec.each}", "array<variant>")
            if spec.each
            else array(record)
        )
        turns = coalesce(transform(items, build_turn), array())
        return F.filter(turns, lambda turn: turn.text != "") if spec.optional else turns

    return concat(*map(extract_spec_turns, layout.turns))


def _extract_string(item: Column, path: str) -> Column:
    return null_to_empty(try_variant_get(item, f"$.{path}", "string"))
