"""Description of a star schema and the market-watch configuration of it.

Every operator takes table and column names from these objects instead of
hard-coding them, so another listing warehouse is another ``StarSchema``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Column lists of the staging table, as the crawler writes it.
STAGING_TEXT_COLUMNS = (
    "companyfullname",
    "stockshortname",
    "stockcode",
    "marketname",
    "shariah",
    "sector",
    "marketcap",
    "lastprice",
    "priceearningratio",
    "dividentyield",
    "returnonequity",
)
STAGING_COLUMNS = ("id", *STAGING_TEXT_COLUMNS, "loaddatetime")

# Measures stored as decimals in the fact; marketcap stays text.
MEASURES = ("lastprice", "priceearningratio", "dividentyield", "returnonequity")
MEASURE_TYPE = T.DecimalType(18, 6)

# The 12 natural columns of one observation (the denormalized fact).
NATURAL_COLUMNS = (
    "companyfullname",
    "stockshortname",
    "stockcode",
    "marketname",
    "shariah",
    "sector",
    "marketcap",
    *MEASURES,
    "loaddate",
)

STAGING_SCHEMA = T.StructType(
    [T.StructField("id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in STAGING_TEXT_COLUMNS]
    + [T.StructField("loaddatetime", T.TimestampNTZType())]
)

PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
    ]
)


@dataclass(frozen=True)
class Dimension:
    """One dimension: its table, surrogate key, natural columns and fact column."""

    table: str
    key: str
    natural: tuple[str, ...]
    fact_key: str
    schema: T.StructType
    not_null: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key, *self.natural)


@dataclass(frozen=True)
class StarSchema:
    """A fact table with its dimensions.

    ``date_dimension`` names the dimension whose natural value is derived from
    the load timestamp and that carries calendar attributes.
    """

    fact: str
    fact_id: str
    dimensions: tuple[Dimension, ...]
    fact_schema: T.StructType
    text_measures: tuple[str, ...]
    measures: tuple[str, ...]
    date_dimension: str
    date_column: str = "loaddate"
    calendar_columns: tuple[str, ...] = ("day", "dayofweek", "month", "quarter", "year")
    load_order: tuple[str, ...] = field(default_factory=tuple)

    def dimension(self, table: str) -> Dimension:
        for dim in self.dimensions:
            if dim.table == table:
                return dim
        raise KeyError(table)

    @property
    def tables(self) -> tuple[str, ...]:
        return (*(d.table for d in self.dimensions), self.fact)

    @property
    def fact_keys(self) -> tuple[str, ...]:
        return tuple(d.fact_key for d in self.dimensions)

    @property
    def fact_columns(self) -> tuple[str, ...]:
        """Fact columns in table order: id, keys, text measures, measures, date key."""
        keys = [d.fact_key for d in self.dimensions if d.table != self.date_dimension]
        date_key = self.dimension(self.date_dimension).fact_key
        return (self.fact_id, *keys, *self.text_measures, *self.measures, date_key)

    @property
    def natural_columns(self) -> tuple[str, ...]:
        cols: list[str] = []
        for dim in self.dimensions:
            if dim.table != self.date_dimension:
                cols.extend(dim.natural)
        return (*cols, *self.text_measures, *self.measures, self.date_column)

    @property
    def keyed_columns(self) -> tuple[str, ...]:
        """The fact columns that identify an observation: all but the id."""
        return self.fact_columns[1:]


def _struct(ddl: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in ddl])


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()

COMPANY = Dimension(
    "dim_bursacomp",
    "company_key",
    ("companyfullname", "stockshortname", "stockcode"),
    "company_key",
    _struct([("company_key", _L), ("companyfullname", _S), ("stockshortname", _S), ("stockcode", _S)]),
)
MARKET = Dimension(
    "dim_market", "market_key", ("marketname",), "market_key",
    _struct([("market_key", _L), ("marketname", _S)]),
)
SHARIAH = Dimension(
    "dim_shariahcompliance", "shariah_key", ("shariah",), "shariah_key",
    _struct([("shariah_key", _L), ("shariah", _S)]), not_null=("shariah",),
)
SECTOR = Dimension(
    "dim_sector", "sector_key", ("sector",), "sector_key",
    _struct([("sector_key", _L), ("sector", _S)]), not_null=("sector",),
)
DATE = Dimension(
    "dim_date", "date_key", ("loaddate",), "loaddate_key",
    _struct(
        [("date_key", _L), ("loaddate", T.DateType()), ("day", _I), ("dayofweek", _S),
         ("month", _S), ("quarter", _I), ("year", _I)]
    ),
    not_null=("loaddate", "day", "dayofweek", "month", "quarter", "year"),
)

FACT_SCHEMA = _struct(
    [("id", _L), ("company_key", _L), ("market_key", _L), ("shariah_key", _L), ("sector_key", _L),
     ("marketcap", _S)]
    + [(m, MEASURE_TYPE) for m in MEASURES]
    + [("loaddate_key", _L)]
)

MARKET_WATCH = StarSchema(
    fact="fact_marketwatch",
    fact_id="id",
    dimensions=(COMPANY, MARKET, SHARIAH, SECTOR, DATE),
    fact_schema=FACT_SCHEMA,
    text_measures=("marketcap",),
    measures=MEASURES,
    date_dimension="dim_date",
    # Order in which a database export loads the tables: dimensions, then the fact.
    load_order=("dim_shariahcompliance", "dim_sector", "dim_market", "dim_date", "dim_bursacomp",
                "fact_marketwatch"),
)

WAREHOUSE_TABLES = MARKET_WATCH.tables


def table_schema(name: str, star: StarSchema = MARKET_WATCH) -> T.StructType:
    if name == star.fact:
        return star.fact_schema
    return star.dimension(name).schema
