"""Pipeline that turns raw documents into training-ready token files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from portledger.llm import stages

STAGES = [
    ("quality", stages.drop_low_quality),
    ("near_duplicates", stages.drop_near_duplicates),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.mix_to_weights),
    ("token_files", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Clean, deduplicate, decontaminate, mix and encode the documents in `sf_dir`, and return an output manifest.

    Token files are written to `output`, or to a new directory under `spark.checkpoint.dir`.
    """
    *prep_stages, encode = (stage for _, stage in STAGES)
    return stages.run_stages(
        spark,
        sf_dir,
        [*prep_stages, partial(encode, output=output) if output else encode],
    )
