"""The source profile: every profile of every source written as a side table, overlap returned.

The report is a pure function of its inputs; side tables are overwritten, so a
rerun produces identical output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ludex.operators import profile as prof
from ludex.operators.common import union_all
from ludex.sources.tables import write_tables


def source_profile_report(spark: SparkSession, staged: dict[str, DataFrame], raw_lines: DataFrame,
                          out_dir: str) -> DataFrame:
    """Write the side profiles under ``out_dir`` and return the title-key overlap table.

    ``staged`` maps the names catalog_rows, stream_months, stream_totals and
    critic_reviews to their tables.
    """
    sources = prof.title_sources(staged["catalog_rows"], staged["stream_months"], staged["critic_reviews"])
    written = write_tables({
        f"{out_dir}/column_profile": union_all([prof.column_profile(df, name) for name, df in staged.items()]),
        f"{out_dir}/source_file_stats": prof.file_stats(raw_lines),
        f"{out_dir}/encoding_detection": prof.detect_encoding(raw_lines),
        f"{out_dir}/top_values": prof.top_values(staged["catalog_rows"], "genres", "catalog_rows.genres")
        .unionByName(prof.top_values(staged["critic_reviews"], "platform", "critic_reviews.platform")),
        f"{out_dir}/distinct_title_keys": prof.distinct_title_counts(sources),
        f"{out_dir}/period_range": prof.period_extremes(staged["stream_months"], "stream_months")
        .unionByName(prof.period_extremes(staged["stream_totals"], "stream_totals")),
        f"{out_dir}/_title_key_membership": prof.key_membership(sources),
    })
    membership = written[f"{out_dir}/_title_key_membership"]
    final = write_tables({f"{out_dir}/sample_matches": prof.sample_matches(membership, 15),
                          f"{out_dir}/title_key_overlap": prof.key_overlap(membership)})
    return final[f"{out_dir}/title_key_overlap"]
