"""Mapping of hosts to countries by hostname suffix."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hitmill.operators.fields import with_fields

COUNTRIES_SCHEMA = "country STRING, suffix STRING, position INT, rest_label STRING, utc_offset_minutes INT"

# Standard report countries: name, host suffix, position, remainder label, UTC offset in minutes.
DEFAULT_COUNTRIES = (
    ("Germany", ".de", 1, "Remaining German Host Requests", 60),
    ("Canada", ".ca", 2, "Remaining Canada Host Requests", -300),
    ("Singapore", ".sg", 3, "Remaining Singapore Host Requests", 480),
)

MAX_BROADCAST_COUNTRIES = 10_000


class Countries:
    """A country lookup table (see ``COUNTRIES_SCHEMA``) with one row per ``country``.

    A host matches every country whose suffix it ends with. Matching is literal and case-sensitive.
    """

    def __init__(
        self, table: DataFrame, max_broadcast: int = MAX_BROADCAST_COUNTRIES
    ) -> None:
        self.table = table
        self._max_broadcast = max_broadcast

    def tag(
        self, df: DataFrame, *attributes: str, keep_unmatched: bool = False
    ) -> DataFrame:
        """Join each row to all countries matching its ``host``, adding ``country`` and attributes.

        Unmatched rows are dropped, or kept with a null country if ``keep_unmatched`` is set.
        This is a hash join keyed on the last n bytes, where n is the shortest suffix length, so a
        host is compared only with the few suffixes sharing its key, however many countries exist.
        """
        host_key = self._tail("host")
        suffix_key = self._tail("suffix")
        join_condition = F.expr(
            f"{host_key} = {suffix_key} AND endswith(host, suffix) AND host != ''"
        )
        suffixes_df = self.lookup(self.table.select("country", "suffix", *attributes))
        return df.join(
            suffixes_df, join_condition, "left" if keep_unmatched else "inner"
        ).drop("suffix")

    def with_longest_suffix(self, df: DataFrame) -> DataFrame:
        """Add ``suffix``, the longest suffix matching ``host``, or the empty string if none does.

        Uses one hash join per distinct suffix length, so rows are never duplicated.
        """
        suffix_lengths_df = self.table.selectExpr(
            "suffix AS ending", "length(suffix) AS length"
        ).distinct()
        df = df.withColumn("suffix", F.lit(""))
        for length in sorted(suffix_lengths_df.agg(F.collect_set("length")).first()[0]):
            suffixes_df = self.lookup(
                suffix_lengths_df.filter(F.col("length") == length).select("ending")
            )
            joined_df = df.join(
                suffixes_df, F.expr(f"right(host, {length}) = ending"), "left"
            )
            df = joined_df.withColumn("suffix", F.coalesce("ending", "suffix")).drop(
                "ending"
            )
        return df

    def blank_others(self, log_df: DataFrame) -> DataFrame:
        """Set ``host`` to the empty string where its trailing bytes cannot match any country.

        When grouping by host, partial aggregation then collapses those lines into one group before
        the shuffle, while they still contribute to the log's date range.
        """
        lines_df = with_fields(log_df, "host")
        if not self._are_few:
            return lines_df
        suffix_keys = [
            self._tail(f"X'{suffix.hex()}'") for suffix in self._suffixes
        ] or ["NULL"]
        may_match = f"{self._tail('host')} IN ({', '.join(suffix_keys)})"
        return lines_df.withColumn("host", F.expr(f"IF({may_match}, host, '')"))

    def lookup(self, per_country_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a per-country table if the country count is within the limit."""
        return F.broadcast(per_country_df) if self._are_few else per_country_df

    def pad(self, df: DataFrame) -> DataFrame:
        """Append a null-padded row for each country, so every country appears after grouping."""
        return df.unionByName(self.table.select("country"), allowMissingColumns=True)

    def _tail(self, expr: str) -> str:
        num_bytes = self._shortest_suffix
        return f"STRING(substring(BINARY({expr}), {-num_bytes}, {num_bytes}))"

    @cached_property
    def _suffixes(self) -> list[bytes]:
        suffixes_df = self.table.selectExpr("BINARY(suffix)")
        return [row[0] for row in suffixes_df.take(self._max_broadcast + 1)]

    @property
    def _are_few(self) -> bool:
        return len(self._suffixes) <= self._max_broadcast

    @cached_property
    def _shortest_suffix(self) -> int:
        if self._are_few:
            return min(map(len, self._suffixes), default=0)
        return self.table.selectExpr("min(octet_length(suffix))").first()[0]


def default_countries(spark: SparkSession) -> Countries:
    """Return the default lookup table of Germany, Canada and Singapore."""
    return Countries(spark.createDataFrame(list(DEFAULT_COUNTRIES), COUNTRIES_SCHEMA))
