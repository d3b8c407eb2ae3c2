"""Training corpus pipeline: the ordered stages that turn raw documents into token files."""

from pyspark.sql import DataFrame, SparkSession

from pagetrail.llm import stages

STAGES = [
    ("language_id", stages.filter_languages),
    ("near_duplicates", stages.remove_near_duplicates),
    ("decontamination", stages.decontaminate),
    ("source_mix", stages.mix_sources),
    ("token_files", stages.encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return each document's token file location."""
    return stages.run_stages(spark, STAGES, sf_dir)
