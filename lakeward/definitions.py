"""Dataset definitions recorded on first write, and schema enforcement and evolution for later writes."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from dataclasses import field as dataclass_field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructField,
    StructType,
)

from lakeward.sizing import estimate_size_bytes

BUCKET_BYTES = 256 * 2**20
MIN_BUCKET_BYTES = 4 * 2**20
MAX_BUCKETS = 2**16

# Decimal digits required by each integer type, and integer digits that each float type represents exactly.
_INTEGER_DIGITS = {ByteType(): 3, ShortType(): 5, IntegerType(): 10, LongType(): 19}
_FLOAT_DIGITS = {FloatType(): 7, DoubleType(): 15}


class SchemaMismatch(ValueError):
    """Raised when incoming data is incompatible with the target dataset. No data has been written."""


@dataclass(frozen=True)
class DatasetDefinition:
    """The schema, file format and layout of a dataset.

    ``partition_by`` lists the partition columns. With ``bucket_by``, rows are hashed on those columns into
    ``buckets`` sorted files, so a join on them shuffles only the other side. With ``newest_per``, each write
    is unique on that key, and readers see only the row with the highest ``version`` per key.
    ``constraints`` maps names to Spark SQL conditions, none of which may be false for a stored row.
    """

    schema: StructType
    table_format: str = "parquet"
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    newest_per: Sequence[str] = ()
    version: str | None = None
    constraints: Mapping[str, str] = dataclass_field(default_factory=dict)

    @classmethod
    def of(
        cls, df: DataFrame, table_format: str = "parquet", **layout
    ) -> DatasetDefinition:
        """Create a definition from a dataset's initial DataFrame, making all columns nullable."""
        base_schema = StructType(
            [StructField(field.name, field.dataType) for field in df.schema]
        )
        return cls(base_schema.toNullable(), table_format, **layout)

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> DatasetDefinition:
        return cls(**{**data, "schema": StructType.fromJson(data["schema"])})

    def to_json(self) -> dict[str, Any]:
        return {**vars(self), "schema": self.schema.jsonValue()}

    def require_partitioning(self, partition_by: Sequence[str]) -> None:
        """Raise if ``partition_by`` differs from the dataset's partitioning. An empty value inherits it."""
        if partition_by and list(partition_by) != list(self.partition_by):
            raise SchemaMismatch(
                f"The table is partitioned by {list(self.partition_by)}, not {list(partition_by)}"
            )


def choose_bucket_count(stored_df: DataFrame) -> int:
    """Choose a power of two that keeps buckets within ``BUCKET_BYTES`` and uses all cores if data size allows."""
    size_bytes = estimate_size_bytes(stored_df)
    parallelism = stored_df.sparkSession.sparkContext.defaultParallelism
    min_buckets = max(
        1,
        -(-size_bytes // BUCKET_BYTES),
        min(parallelism, size_bytes // MIN_BUCKET_BYTES),
    )
    return min(1 << (min_buckets - 1).bit_length(), MAX_BUCKETS)


def _is_lossless_cast(given: DataType, target: DataType) -> bool:
    """Return whether every value of the primitive type ``given`` is exactly representable in ``target``."""
    if given == target or isinstance(given, NullType):
        return True
    if isinstance(target, DecimalType):
        integer_digits = target.precision - target.scale
        if isinstance(given, DecimalType):
            return (
                given.scale <= target.scale
                and given.precision - given.scale <= integer_digits
            )
        return given in _INTEGER_DIGITS and _INTEGER_DIGITS[given] <= integer_digits
    if given in _INTEGER_DIGITS:
        return _INTEGER_DIGITS[given] <= (_INTEGER_DIGITS | _FLOAT_DIGITS).get(
            target, 0
        )
    return (given, target) == (FloatType(), DoubleType())


@dataclass(frozen=True)
class _SchemaComparator:
    case_sensitive: bool
    merging: bool

    def of_types(self, given: DataType, target: DataType, name: str) -> Iterator[str]:
        def both_are(type_class: type) -> bool:
            return isinstance(given, type_class) and isinstance(target, type_class)

        if both_are(StructType):
            yield from self.of_fields(given, target, f"{name}.")
        elif both_are(ArrayType):
            yield from self.of_types(
                given.elementType, target.elementType, f"{name}.element"
            )
        elif both_are(MapType):
            yield from self.of_types(given.keyType, target.keyType, f"{name}.key")
            yield from self.of_types(given.valueType, target.valueType, f"{name}.value")
        elif not (
            _is_lossless_cast(given, target)
            or (self.merging and both_are(IntegralType))
        ):
            yield f"column {name} is {given.simpleString()}, but the table holds {target.simpleString()}"

    def of_fields(
        self, given: StructType, target: StructType, prefix: str = ""
    ) -> Iterator[str]:
        normalize = str if self.case_sensitive else str.lower
        unmatched = {normalize(field.name): field for field in target}
        target_names = set(map(normalize, target.names))
        for field in given:
            name = prefix + field.name
            if target_field := unmatched.pop(normalize(field.name), None):
                yield from self.of_types(field.dataType, target_field.dataType, name)
            elif normalize(field.name) in target_names:
                yield f"column {name} is given twice"
            elif prefix or not self.merging:
                yield f"column {name} is not in the table"
        if self.merging:
            yield from (
                f"column {prefix}{field.name} is missing"
                for field in unmatched.values()
            )


def _is_case_sensitive(df: DataFrame) -> bool:
    return df.sparkSession.conf.get("spark.sql.caseSensitive").lower() == "true"


def evolve_schema(df: DataFrame, schema: StructType) -> StructType:
    """Minimally evolve ``schema`` to accept ``df``, or raise :class:`SchemaMismatch` if that is impossible.

    New columns and nested fields are appended. Types are widened only when the cast is lossless.
    """
    normalize = str if _is_case_sensitive(df) else str.lower

    def widen_type(current: DataType, given: DataType) -> DataType:
        match current, given:
            case StructType(), StructType():
                new_fields = {normalize(field.name): field for field in given}
                pairs = [
                    (field, new_fields.pop(normalize(field.name), field))
                    for field in current
                ]
                pairs += [(field, field) for field in new_fields.values()]
                return StructType(
                    [
                        StructField(old.name, widen_type(old.dataType, new.dataType))
                        for old, new in pairs
                    ]
                )
            case ArrayType(), ArrayType():
                return ArrayType(widen_type(current.elementType, given.elementType))
            case MapType(), MapType():
                return MapType(
                    widen_type(current.keyType, given.keyType),
                    widen_type(current.valueType, given.valueType),
                )
        return given if _is_lossless_cast(current, given) else current

    evolved_schema = widen_type(schema, df.schema)
    conform_to_schema(df, evolved_schema)
    return evolved_schema


def conform_to_schema(
    df: DataFrame, schema: StructType, merging: bool = False
) -> DataFrame:
    """Project ``df`` onto ``schema``, or raise :class:`SchemaMismatch` listing every incompatible column.

    Columns are resolved by name at every nesting level. Missing columns are filled with null and unknown
    columns are rejected. Each type must match the table's or widen to it losslessly. No Spark job is
    triggered, so ``df`` may be a streaming DataFrame.

    When ``merging``, missing columns are rejected instead, since they would overwrite stored values with null.
    Extra columns, such as a change sequence column, are dropped, and integers may be narrowed: an overflow
    fails the write.
    """
    if mismatches := list(
        _SchemaComparator(_is_case_sensitive(df), merging).of_fields(df.schema, schema)
    ):
        raise SchemaMismatch("The rows don't fit the table: " + "; ".join(mismatches))
    return df.to(schema.toNullable())
