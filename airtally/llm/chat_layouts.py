"""Normalize chat records of different layouts to one schema: a list of turns with role and text.

Each record is a JSON object. Its schema fingerprint, a hash of its nested field paths, selects the
declared layout that defines how to extract the turns. Paths that no layout declares are excluded
from the fingerprint, so dataset-specific metadata is ignored. Implemented in pure Spark SQL.
"""

import itertools
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS_TYPE = "array<struct<role: string, text: string>>"
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


@dataclass(frozen=True)
class FixedRoleTurn:
    """A turn with a fixed ``role``, whose text is the ``fields`` values joined by blank lines."""

    role: str
    fields: Sequence[str]
    even_if_empty: bool = True

    @property
    def paths(self) -> set[str]:
        """The field paths this source reads."""
        return set(self.fields)

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        parts = (F.nullif(record["fields"][name], F.lit("")) for name in self.fields)
        turns = F.array(_build_turn(F.lit(self.role), F.concat_ws("\n\n", *parts)))
        return (
            turns
            if self.even_if_empty
            else F.filter(turns, lambda turn: turn["text"] != "")
        )


@dataclass(frozen=True)
class MessageTurns:
    """Turns with a role field, read from the ``within`` list or, if unset, the record itself."""

    role: str
    text: str
    within: str | None = None
    role_names: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> set[str]:
        """The field paths this source reads."""
        prefix = f"{self.within}[]." if self.within else ""
        return {prefix + self.role, prefix + self.text}

    def turns(self, record: Column) -> Column:
        """Extract the turns from a parsed record."""
        role_map = F.create_map(*map(F.lit, itertools.chain(*self.role_names.items())))

        def to_turn(message: Column) -> Column:
            mapped_role = role_map.cast("map<string, string>")[message[self.role]]
            return _build_turn(
                F.coalesce(mapped_role, message[self.role]), message[self.text]
            )

        messages = (
            record["lists"][self.within] if self.within else F.array(record["fields"])
        )
        return F.transform(messages, to_turn)


@dataclass(frozen=True)
class RecordLayout:
    """A record format and the sources of its turns. The ``optional`` paths may be absent."""

    name: str
    sources: Sequence[FixedRoleTurn | MessageTurns]
    optional: Sequence[str] = ()

    def shapes(self) -> Iterator[frozenset[str]]:
        """Yield every set of field paths that matches this layout."""
        source_paths = frozenset().union(*(source.paths for source in self.sources))
        for size in range(len(self.optional) + 1):
            for optional_paths in itertools.combinations(self.optional, size):
                yield source_paths.difference(self.optional).union(optional_paths)


_SYSTEM_TURN = FixedRoleTurn("system", ["system"], even_if_empty=False)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant"}
LAYOUTS = (
    RecordLayout("turn", [MessageTurns("role", "text")]),
    RecordLayout(
        "prompt",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["prompt"]),
            FixedRoleTurn("assistant", ["completion"]),
        ],
        optional=["system", "text"],
    ),
    RecordLayout(
        "instruction",
        [
            _SYSTEM_TURN,
            FixedRoleTurn("user", ["instruction", "input"]),
            FixedRoleTurn("assistant", ["output"]),
        ],
        optional=["system", "input", "text"],
    ),
    RecordLayout(
        "messages",
        [_SYSTEM_TURN, MessageTurns("role", "content", within="messages")],
        optional=["system", "prompt"],
    ),
    RecordLayout(
        "dialogue",
        [
            _SYSTEM_TURN,
            MessageTurns(
                "from", "value", within="conversations", role_names=_ROLE_ALIASES
            ),
        ],
        optional=["system"],
    ),
)


def columns_to_record(*columns: Column | str) -> Column:
    """Serialize flat or nested columns to a JSON record, keeping null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def normalize_turns(
    records_df: DataFrame, layouts: Sequence[RecordLayout] = LAYOUTS
) -> DataFrame:
    """Return ``conv_id``, ``position``, ``fingerprint``, ``layout`` and ``turns`` per ``record``.

    A null role or text becomes an empty string. A record that is null, is not a JSON object or
    matches no layout is kept with a null ``layout`` and no turns. Other columns are ignored.
    """
    shapes = [(shape, layout.name) for layout in layouts for shape in layout.shapes()]
    if len(dict(shapes)) < len(shapes):
        raise ValueError("two layouts allow the same set of fields")
    known_paths = sorted(frozenset().union(*dict(shapes)))
    list_fields = sorted(
        {path.partition("[]")[0] for path in known_paths if "[]" in path}
    )
    layout_by_fingerprint = F.map_from_arrays(
        F.array(*(_schema_fingerprint(F.lit(sorted(shape))) for shape, _ in shapes)),
        F.lit([name for _, name in shapes]),
    )

    parsed = F.col("parsed")
    turns = F.when(F.col("layout").isNull(), F.array().cast(TURNS_TYPE))
    for layout in layouts:
        layout_turns = F.concat(*(source.turns(parsed) for source in layout.sources))
        turns = turns.when(F.col("layout") == layout.name, layout_turns)
    fields = F.from_json("record", "map<string, string>", _UNLIMITED_STRING_OPTIONS)
    return (
        records_df.select("conv_id", "position", fields.alias("fields"))
        .withColumn(
            "parsed", F.struct("fields", _parse_lists(list_fields).alias("lists"))
        )
        .withColumn(
            "fingerprint",
            _schema_fingerprint(
                F.array_intersect(F.lit(known_paths), _field_paths(list_fields))
            ),
        )
        .withColumn("layout", layout_by_fingerprint[F.col("fingerprint")])
        .select("conv_id", "position", "fingerprint", "layout", turns.alias("turns"))
    )


def _parse_lists(list_fields: Iterable[str]) -> Column:
    def parse_list(name: str) -> Column:
        return F.from_json(
            F.col("fields")[name],
            "array<map<string, string>>",
            _UNLIMITED_STRING_OPTIONS,
        )

    return F.struct(
        *(F.array_compact(parse_list(name)).alias(name) for name in list_fields)
    )


def _field_paths(list_fields: Iterable[str]) -> Column:
    """Return the parsed record's top-level fields and the ``list[].field`` paths of its lists."""

    def get_nested_paths(name: str) -> Column:
        keys = F.flatten(
            F.transform(F.col("parsed")["lists"][name], lambda item: F.map_keys(item))
        )
        return F.transform(
            F.array_distinct(keys), lambda key: F.concat(F.lit(f"{name}[]."), key)
        )

    return F.flatten(
        F.array_compact(
            F.array(F.map_keys("parsed.fields"), *map(get_nested_paths, list_fields))
        )
    )


def _schema_fingerprint(paths: Column) -> Column:
    return F.xxhash64(F.array_join(F.sort_array(paths), "\n"))


def _build_turn(role: Column, text: Column) -> Column:
    empty = F.lit("")
    return F.struct(
        F.coalesce(role, empty).alias("role"), F.coalesce(text, empty).alias("text")
    )
