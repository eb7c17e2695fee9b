"""File scans.

Every reader returns a lazy DataFrame; Catalyst pushes the later filters and column selections
into the scan, so callers never pre-select columns here.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from tollgate.tables.locations import file_system, fresh_location


def table_path(root: str, name: str) -> str:
    """Location of a table stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: StructType | None = None) -> DataFrame:
    """Read one Parquet table of a table folder. Zone-less timestamps read as ``timestamp_ntz``.

    Known raw tables are read with their declared schema (no inference pass over file footers;
    a file whose column types differ fails the read); others, or ``schema`` when given, as
    stated."""
    from tollgate.sources.schemas import RAW_TABLE_SCHEMAS

    declared = schema if schema is not None else RAW_TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(declared) if declared is not None else spark.read
    return reader.parquet(table_path(root, name))


def parquet_scan(spark: SparkSession, path: str | Sequence[str], timestamp_columns: Iterable[str] = ()) -> DataFrame:
    """Read Parquet and make the named columns zone-less timestamps (values unchanged when they
    already are)."""
    paths = [path] if isinstance(path, str) else list(path)
    df = spark.read.parquet(*paths)
    return df.withColumns({c: F.col(c).cast("timestamp_ntz") for c in timestamp_columns})


def parquet_external_table(spark: SparkSession, name: str, path_glob: str) -> DataFrame:
    """Expose every Parquet file matching a wildcard as one queryable view, read in place."""
    df = spark.read.parquet(path_glob)
    df.createOrReplaceTempView(name)
    return df


def csv_scan_inferred(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Read CSV with a header, inferring whole numbers, decimals and text.

    Inference reads the data once more; prefer :func:`csv_scan_typed` for large inputs."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.option("header", True).option("inferSchema", True).csv(paths)


def csv_scan_typed(spark: SparkSession, path: str | Sequence[str], schema: StructType, strict: bool = True) -> DataFrame:
    """Read CSV with a header against a declared schema (bound by position).

    ``strict`` stops the job on a header that names other columns or another order than the schema, and
    on a value that does not convert; otherwise the header is ignored, such values become NULL and
    surplus values are dropped. gzip input is decompressed transparently. For files whose columns come
    in any order, see :func:`csv_scan_by_header`."""
    paths = [path] if isinstance(path, str) else list(path)
    mode = "FAILFAST" if strict else "PERMISSIVE"
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", not strict)
        .option("mode", mode)
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .csv(paths)
    )


def csv_scan_by_name(spark: SparkSession, path: str | Sequence[str], types: dict[str, str]) -> DataFrame:
    """Read CSV with a header as text, then cast the named columns (declared by name, so file
    column order does not matter). Unnamed columns stay text."""
    raw = spark.read.option("header", True).csv([path] if isinstance(path, str) else list(path))
    return raw.select([F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])


def csv_scan_by_header(spark: SparkSession, paths: Sequence[str], schema: StructType) -> tuple[DataFrame, dict[str, str]]:
    """Read CSV files whose columns come in any order, by the names in each file's header, whatever their
    case. Columns that ``schema`` doesn't name are ignored.

    Returns the typed rows with ``source_file`` and ``unfit``, true for a line with too few or too many values or
    with one that doesn't convert to its type (it reads NULL), and the files that could not be read at all,
    with the reason. Empty values are NULL. Files with the same header are read in one scan."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    unreadable: dict[str, str] = {}
    for path in paths:
        first = spark.read.csv(path).first()
        header = tuple((name or "").strip().lower() for name in first or ())
        wrong = [f.name for f in schema.fields if header.count(f.name.lower()) != 1]
        if wrong:
            unreadable[path] = f"not exactly one column {wrong[0]}"
        else:
            layouts.setdefault(header, []).append(path)
    typed = spark.createDataFrame([], StructType([*schema.fields, StructField("source_file", StringType()), StructField("unfit", BooleanType())]))
    for header, files in layouts.items():
        places = {name: f"c{i}" for i, name in enumerate(header)}
        text = StructType([StructField(name, StringType()) for name in [*places.values(), "misfit"]])
        raw = spark.read.schema(text).option("header", True).option("columnNameOfCorruptRecord", "misfit").csv(files)
        given = {f.name: F.nullif(F.col(places[f.name.lower()]), F.lit("")) for f in schema.fields}
        cast = {f.name: given[f.name].try_cast(f.dataType) for f in schema.fields}
        unfit = F.col("misfit").isNotNull()
        for name, value in given.items():
            unfit = unfit | (value.isNotNull() & cast[name].isNull())
        typed = typed.unionByName(raw.select(*[c.alias(n) for n, c in cast.items()], F.col("_metadata.file_path").alias("source_file"),
                                             unfit.alias("unfit")))
    return typed, unreadable


def file_name_column() -> Column:
    """Name (not path) of the file each row was read from, without a ``.gz`` suffix."""
    return F.regexp_replace(F.col("_metadata.file_name"), r"\.gz$", "")


def monthly_files(root: str, service: str, months: Iterable[tuple[int, int]], suffix: str = "csv") -> list[str]:
    """Paths of monthly trip files named ``<service>_tripdata_<yyyy>-<MM>.<suffix>``."""
    return [f"{root.rstrip('/')}/{service}_tripdata_{y:04d}-{m:02d}.{suffix}" for (y, m) in months]


def month_range(first: tuple[int, int], last: tuple[int, int]) -> list[tuple[int, int]]:
    """Inclusive list of (year, month) from ``first`` to ``last``."""
    (y, m), out = first, []
    while (y, m) <= last:
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def csv_external_table(spark: SparkSession, name: str, path: str | Sequence[str], schema: StructType) -> DataFrame:
    """Query a CSV in place as the view ``name``: the header is skipped, values beyond the
    declared columns are ignored, and a value that does not convert to its declared type stops
    the query (short rows read NULL for the missing values).

    Values are read as text by position and then cast strictly, because Spark's lenient CSV
    mode would otherwise turn unreadable values into NULL."""
    from tollgate.functions.casts import strict_cast

    paths = [path] if isinstance(path, str) else list(path)
    text_schema = StructType([StructField(f.name, StringType(), True) for f in schema.fields])
    raw = spark.read.schema(text_schema).option("header", True).option("mode", "PERMISSIVE").csv(paths)
    typed = raw.select(*[
        (strict_cast(F.col(f.name), f.dataType.simpleString(), f.name) if not isinstance(f.dataType, StringType)
         else F.col(f.name)).alias(f.name)
        for f in schema.fields
    ])
    typed.createOrReplaceTempView(name)
    return typed


def monthly_file_scan(spark: SparkSession, root: str, service: str, months: Iterable[tuple[int, int]],
                      schemas: dict[str, StructType] | None = None, file_name: str | None = "filename") -> DataFrame:
    """Read the monthly CSV files of one service (``<service>_tripdata_<yyyy>-<MM>.csv``, gzip
    allowed) in one scan, with the schema the service declares, stamping each row's file name."""
    months = list(months)
    names = [f"{service}_tripdata_{y:04d}-{m:02d}.csv" for (y, m) in months]
    paths = [f"{root.rstrip('/')}/{n}*" for n in names]
    if schemas is None:
        from tollgate.sources.schemas import MONTHLY_CSV_SCHEMAS as schemas
    df = csv_scan_typed(spark, paths, schemas[service])
    return df.withColumn(file_name, file_name_column()) if file_name else df


# Standard JSON only (no single quotes, no NaN), with strings of any length.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": str(2**31 - 1)}


def is_json(body: Column) -> Column:
    """Whether a text is exactly one JSON value. Put in a list before an end mark, it must give a
    list of two: a broken value breaks the list, and anything after the value adds to it. The mark is a
    digest of the text, which the text therefore cannot hold."""
    end = F.sha2(body, 256)
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(',"'), end, F.lit('"]')), "array<string>", STRICT_JSON)
    return F.coalesce((F.size(listed) == 2) & (F.element_at(listed, -1) == end), F.lit(False))


def json_lines(lines: DataFrame, schema: str, name: str) -> DataFrame:
    """Write JSON texts (column ``value``) to a shared folder, one per line, and read them with Spark's JSON
    reader. Unlike ``from_json`` it keeps the text of a number as it was written: 136.60 stays 136.60."""
    spark = lines.sparkSession
    path = fresh_location(spark, name)
    # Outside of strings, where JSON has them escaped, line breaks are only white space.
    lines.select(F.regexp_replace("value", "[\r\n]", " ").alias("value")).write.text(path)
    target, fs = file_system(spark, path)
    fs.deleteOnExit(target)
    return spark.read.schema(schema).options(**STRICT_JSON).json(path)


def json_records(documents: DataFrame, body_column: str = "body", keep: Sequence[str] = (), field: str | None = "products") -> DataFrame:
    """The records in JSON documents: the elements of a document's top-level array, or of the array under
    ``field``. Documents that are not valid JSON or hold no such array have none.

    Returns the columns ``keep``, ``position`` (from 0) and ``record``, which maps an object's keys to their
    values as text: a string as it is, a number or a nested value as written, NULL for null. An element
    that is no object has a NULL record."""
    body = F.col(body_column)
    kept = documents.select(*keep).schema
    about = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in keep])) if keep else F.lit("{}")
    about_schema = f"about struct<{', '.join(f'`{c}`: string' for c in keep)}>, " if keep else ""

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit('{"about": '), about, F.lit(f', "{name}": '), value, F.lit("}"))

    under = (field or "").replace("`", "``")
    pages = json_lines(documents.where(is_json(body)).select(
        F.when(body.rlike(r"^\s*\["), line("listed", body)).otherwise(line("page", body)).alias("value")),
        f"{about_schema}listed array<string>" + (f", page struct<`{under}`: array<string>>" if field else ""), "json-pages")
    elements = F.coalesce("listed", F.col("page")[field]) if field else F.col("listed")
    found = pages.select(*[F.col("about")[c].alias(c) for c in keep], F.posexplode(elements).alias("position", "element"))
    element = F.when(F.col("element").rlike(r"^\s*\{") & is_json(F.col("element")), F.col("element")).otherwise("null")
    records = json_lines(found.select(F.concat(F.lit('{"about": '), about, F.lit(', "position": '), F.col("position").cast("string"),
                                               F.lit(', "record": '), element, F.lit("}")).alias("value")),
                         f"{about_schema}position int, record map<string, string>", "json-records")
    return records.select(*[F.col("about")[f.name].cast(f.dataType).alias(f.name) for f in kept.fields], "position", "record")


def json_records_scan(spark: SparkSession, path: str | Sequence[str], field: str | None = "products") -> DataFrame:
    """The records in files that hold one JSON document each: ``source_file``, ``position`` and ``record``, as
    :func:`json_records` returns them."""
    documents = spark.read.text([path] if isinstance(path, str) else list(path), wholetext=True)
    return json_records(documents.select(F.col("_metadata.file_path").alias("source_file"), F.col("value").alias("body")),
                        keep=["source_file"], field=field)


def lookup_load(spark: SparkSession, sources: dict[str, str], target_root: str,
                which: Iterable[str] | None = None) -> dict[str, str]:
    """Load all or the selected lookup CSVs (header, inferred types), each replacing its table
    at ``<target_root>/<name>``; a lookup that fails is reported and the others still load.
    Returns each lookup's outcome ("loaded: <rows>" or "failed: <reason>")."""
    outcome = {}
    for name in (list(which) if which is not None else list(sources)):
        target = f"{target_root.rstrip('/')}/{name}"
        try:
            csv_scan_inferred(spark, sources[name]).write.mode("overwrite").parquet(target)
            outcome[name] = f"loaded: {spark.read.parquet(target).count()}"
        except Exception as exc:  # one lookup failing leaves the others to load
            outcome[name] = f"failed: {str(exc)[:300]}"
    return outcome
