"""Data checks: row counts, layer reconciliation, unknown members, SCD history, profiles, constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeroledger.operators.dimensions import UNKNOWN_KEY
from aeroledger.sources.sinks import freeze, replace_table, table_exists


def table_row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per labelled table with its row count (all rows, unknown members included)."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def reconcile_layers(layers: dict[str, tuple[DataFrame, DataFrame, DataFrame, str]]) -> DataFrame:
    """Row counts per entity across source, staging and dimension (unknown member left out).

    `layers` maps entity -> (source, staging, dimension, dimension key column).
    """
    parts = []
    for entity, (source, staging, dim, key) in layers.items():
        counts = [
            source.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("_j"), F.col("n").alias("source_rows")),
            staging.agg(F.count(F.lit(1)).alias("n")).select(F.lit(1).alias("_j"), F.col("n").alias("staging_rows")),
            dim.filter(F.col(key) != UNKNOWN_KEY).agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(1).alias("_j"), F.col("n").alias("dim_rows")),
        ]
        row = reduce(lambda a, b: a.join(b, "_j"), counts)
        parts.append(row.select(
            F.lit(entity).alias("entity"),
            F.col("source_rows").cast("bigint"),
            F.col("staging_rows").cast("bigint"),
            F.col("dim_rows").cast("bigint"),
            (F.col("source_rows") - F.col("dim_rows")).cast("bigint").alias("difference"),
        ))
    return reduce(DataFrame.unionByName, parts)


def check_unknown_members(dims: dict[str, tuple[DataFrame, str, Column, Column]]) -> DataFrame:
    """Per dimension: number of key -1 rows, and that row's business key and label text.

    `dims` maps name -> (dimension, key column, business-key text, label text).
    """
    parts = []
    for name, (dim, key, bk, label) in dims.items():
        unk = dim.filter(F.col(key) == UNKNOWN_KEY)
        parts.append(unk.agg(
            F.count(F.lit(1)).cast("bigint").alias("unknown_rows"),
            F.min(bk).alias("business_key"),
            F.min(label).alias("label"),
        ).select(F.lit(name).alias("dimension"), "unknown_rows", "business_key", "label"))
    return reduce(DataFrame.unionByName, parts)


def check_scd2(dim: DataFrame, key: str = "aircraft_key", bk: str = "bk_tail_number") -> DataFrame:
    """Violating tails per history rule; a correct type 2 dimension gives 0 everywhere."""
    d = dim.filter(F.col(key) != UNKNOWN_KEY)
    w = Window.partitionBy(bk).orderBy("valid_from", key)
    seq = d.select(
        bk, "valid_from", "valid_to", "is_active",
        F.lead("valid_from").over(w).alias("_next_from"),
        F.max("valid_from").over(Window.partitionBy(bk)).alias("_last_from"),
    )
    per_tail = seq.groupBy(bk).agg(
        F.count_if(F.col("is_active") & F.col("valid_to").isNull()).alias("active_without_end"),
        F.count_if(F.col("is_active")).alias("n_active"),
        F.count_if(F.col("_next_from").isNotNull() & (F.col("_next_from") <= F.col("valid_to"))).alias("overlap"),
        F.count_if(F.col("_next_from").isNotNull() & (F.col("_next_from") > F.date_add("valid_to", 1))).alias("gap"),
        F.count_if(F.col("is_active") & (F.col("valid_from") != F.col("_last_from"))).alias("open_not_last"),
    )
    checks = {
        "active_count": F.col("n_active") != 1,
        "overlap": F.col("overlap") > 0,
        "gap": F.col("gap") > 0,
        "open_not_last": F.col("open_not_last") > 0,
    }
    counts = per_tail.agg(
        F.coalesce(F.sum("active_without_end"), F.lit(0)).cast("bigint").alias("active_without_end"),
        *[F.count_if(cond).cast("bigint").alias(name) for name, cond in checks.items()],
    )
    stack = "stack({n}, {pairs}) as (check_name, violations)".format(
        n=len(counts.columns), pairs=", ".join(f"'{c}', `{c}`" for c in counts.columns)
    )
    return counts.selectExpr(stack)


def _missing_pct(missing: Column, rows: Column) -> Column:
    pct = F.when(rows > 0, missing.cast("decimal(20,0)") * F.lit(100) / rows.cast("decimal(20,0)")).otherwise(
        F.lit(0)
    )
    return F.round(pct, 2).cast("decimal(5,2)")


def _value_key(df: DataFrame, c: str) -> Column:
    """Text key of a value with equal values mapping to equal keys (0.0 and -0.0 are one value)."""
    col = F.col(c)
    if df.schema[c].dataType.typeName() in ("double", "float"):
        col = F.when(col == 0, F.lit(0.0)).otherwise(col)
    return col.cast("string")


def unpivot_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (input row, column): `column_name` and the value's text key (null stays null)."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), _value_key(df, c).alias("value")) for c in columns])
    return df.select(F.inline(cells))


def profile_columns(df: DataFrame, type_names: dict[str, str]) -> DataFrame:
    """Exact profile per column: type, rows, distinct non-null values, missing count and percentage.

    Values are unpivoted to (column, value) and de-duplicated with a grouped
    aggregate (combined map-side), so no task holds a whole column.
    """
    names = list(type_names)
    cells = unpivot_values(df, names)
    per_value = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    per_column = per_value.groupBy("column_name").agg(
        F.count("value").cast("bigint").alias("distinct_values"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("missing_count"),
        F.sum("n").cast("bigint").alias("rows"),
    )
    types = df.sparkSession.createDataFrame(list(type_names.items()), "column_name string, column_type string")
    return F.broadcast(types).join(per_column, "column_name", "left").select(
        "column_name", "column_type",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
        F.coalesce(F.col("missing_count"), F.lit(0)).cast("bigint").alias("missing_count"),
        _missing_pct(F.coalesce(F.col("missing_count"), F.lit(0)), F.coalesce(F.col("rows"), F.lit(0))).alias(
            "missing_pct"),
    )


# Sketches of 2^14 registers miss by less than 1% on average and are exact for few values.
SKETCH_BITS = 14


def sketch_columns(df: DataFrame, columns: list[str], *by: str) -> DataFrame:
    """Rows, non-null values and a sketch of the distinct values of every column, for each group `by`.

    One aggregate over the table as it is. The rows can be stored and merged
    later, so that new data costs one scan of the new data.
    """
    cells = [F.struct(F.lit(c).alias("column_name"), F.count(F.lit(1)).alias("rows"), F.count(c).alias("present"),
                      F.hll_sketch_agg(_value_key(df, c), SKETCH_BITS).alias("sketch")) for c in columns]
    return df.groupBy(*by).agg(F.array(*cells).alias("cells")).select(*by, F.inline("cells"))


def profile_from_sketches(sketches: DataFrame, columns: list[str]) -> DataFrame:
    """Profile of each column from stored sketches: estimated distinct values, exact row and missing counts."""
    merged = sketches.groupBy("column_name").agg(
        F.sum("rows").alias("rows"), F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_distinct"),
        F.sum(F.col("rows") - F.col("present")).alias("missing_count"),
    )
    listed = sketches.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")  # an empty table still has columns
    counts = {c: F.coalesce(c, F.lit(0)).cast("bigint") for c in ("rows", "approx_distinct", "missing_count")}
    return listed.join(merged, "column_name", "left").withColumns(counts).select(
        "column_name", *counts, _missing_pct(F.col("missing_count"), F.col("rows")).alias("missing_pct"))


def profile_columns_approx(df: DataFrame, columns: list[str]) -> DataFrame:
    """Profile at scale: estimated distinct values per column, exact row and missing counts."""
    return profile_from_sketches(sketch_columns(df, columns), columns)


def append_checked(
    rows: DataFrame, constraints: dict[str, Column | tuple[DataFrame, str]], path: str, quarantine: str, key: str
) -> DataFrame:
    """Append the rows that keep every constraint to the table at `path`, and put the others into `quarantine`.

    A constraint is a condition on a column, or a bounded dimension with the key
    that must hold its value. All rows are checked before anything is appended.
    They are returned with `violated`, the offending columns in table order.
    Rows whose `key` the table already has are not appended again, so an append
    that was stopped can be repeated.
    """
    spark, offending = rows.sparkSession, []
    checked = rows
    for column, rule in constraints.items():
        if isinstance(rule, tuple):
            dim, dim_key = rule
            known = F.broadcast(dim.select(F.col(dim_key).alias("_known")).distinct())
            checked = checked.join(known, F.col(column) == F.col("_known"), "left").withColumn(f"_holds_{column}", F.col("_known").isNotNull()).drop("_known")
            rule = F.col(f"_holds_{column}")
        offending.append((rows.columns.index(column), F.when(~F.coalesce(rule, F.lit(False)), F.lit(column))))
    listed = F.concat_ws(",", *[c for _, c in sorted(offending, key=lambda x: x[0])])
    checked = freeze(checked.select(*rows.columns, F.nullif(listed, F.lit("")).alias("violated")), "checked")
    valid = checked.filter("violated is null").drop("violated")
    if table_exists(spark, path):
        valid = valid.join(spark.read.parquet(path).select(key), key, "left_anti")
    valid.write.mode("append").parquet(path)
    replace_table(checked.filter("violated is not null"), quarantine)
    return checked


def check_constraints(
    facts: dict[str, tuple[DataFrame, dict[str, tuple[DataFrame, str]], list[str]]]
) -> DataFrame:
    """Not-null, foreign-key and uniqueness violations per fact, key column and rule.

    `facts` maps table -> (fact, {key column: (dimension, dimension key)}, unique columns).
    A null key passes the foreign-key rule; uniqueness counts rows beyond the first per key.
    Each fact is read once: every key is looked up with a left join (dimensions are
    broadcast when their counted rows are few) and all counts come from one aggregate;
    uniqueness takes one grouped aggregate.
    """
    parts = []
    for table, (fact, fks, unique) in facts.items():
        looked = fact
        for i, (col, (dim, dim_key)) in enumerate(fks.items()):
            keys = dim.select(F.col(dim_key).alias(f"_k{i}"), F.lit(True).alias(f"_hit{i}"))
            looked = looked.join(keys, F.col(col) == F.col(f"_k{i}"), "left")
        counts = []
        for i, col in enumerate(fks):
            counts.append(F.count_if(F.col(col).isNull()).cast("bigint").alias(f"nn{i}"))
            counts.append(F.count_if(F.col(col).isNotNull() & F.col(f"_hit{i}").isNull()).cast("bigint").alias(f"fk{i}"))
        wide = looked.agg(*counts)
        pairs = []
        for i, col in enumerate(fks):
            pairs.append(f"'not_null', '{col}', nn{i}")
            pairs.append(f"'foreign_key', '{col}', fk{i}")
        parts.append(wide.selectExpr(
            f"'{table}' as table_name",
            f"stack({2 * len(fks)}, {', '.join(pairs)}) as (rule, column_list, violations)",
        ))
        dup = fact.groupBy(*unique).agg(F.count(F.lit(1)).alias("_n")).agg(
            F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("violations"))
        parts.append(dup.select(F.lit(table).alias("table_name"), F.lit("unique").alias("rule"),
                                F.lit(",".join(unique)).alias("column_list"), "violations"))
    return reduce(DataFrame.unionByName, parts)


def conform_dimension_types(
    rows: dict[str, tuple[DataFrame, str, dict[str, int], list[str], dict[str, str]]]
) -> DataFrame:
    """Rows that would fail the dimension load: too long, missing, or out of decimal range.

    `rows` maps dimension -> (rows, business-key column, {column: max characters},
    [columns that must not be null], {column: 'decimal(p,s)' it must fit}).
    Lengths count Unicode characters after trimming.
    """
    parts = []
    for name, (df, bk, widths, required, decimals) in rows.items():
        for col, width in widths.items():
            parts.append(df.filter(F.char_length(F.trim(F.col(col))) > width).select(
                F.lit(name).alias("dimension"), F.col(bk).alias("business_key"),
                F.lit(col).alias("column_name"), F.lit("too long").alias("problem")))
        for col in required:
            parts.append(df.filter(F.col(col).isNull()).select(
                F.lit(name).alias("dimension"), F.col(bk).alias("business_key"),
                F.lit(col).alias("column_name"), F.lit("missing").alias("problem")))
        for col, typ in decimals.items():
            parts.append(df.filter(F.col(col).isNotNull() & F.col(col).try_cast(typ).isNull()).select(
                F.lit(name).alias("dimension"), F.col(bk).alias("business_key"),
                F.lit(col).alias("column_name"), F.lit("out of range").alias("problem")))
    # Extracts may fail differently at one value; the first problem by name stands for it.
    key = ["dimension", "business_key", "column_name"]
    return reduce(DataFrame.unionByName, parts).groupBy(*key).agg(F.min("problem").alias("problem"))
