"""Turn raw rows into trusted records: standardise every column, then deduplicate by key.

Deduplication is the only step that removes rows. Rows with missing or negative amounts, future dates or
orphaned foreign keys are kept for the data quality jobs to measure.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.entities import ENTITIES, Entity, EntityTables
from ledgerloom.execution import map_concurrently, materialise
from ledgerloom.operators.dedup import (
    rank_by_non_null_priority,
    deduplicate_stored_by_rank,
    rank_by_completeness,
)
from ledgerloom.sources.extracts import read_extract
from ledgerloom.sources.tables import codec_for


def standardise(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Apply the entity's cleaning rules. Other columns, such as lineage, pass through."""
    return raw_df.withColumns(
        {column: rule(column) for column, rule in entity.cleaning.items()}
    )


def dedup_ranking(entity: Entity) -> list[str]:
    """Return the expressions that rank duplicates among the entity's standardised records."""
    return (
        rank_by_non_null_priority(entity.priority)
        if entity.priority
        else rank_by_completeness(entity.attributes)
    )


def standardise_and_deduplicate(raw_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one standardised row per key. For large tables, only the keys and likely duplicates are shuffled."""
    return deduplicate_stored_by_rank(
        standardise(raw_df, entity), [entity.key], dedup_ranking(entity)
    )


def read_trusted(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read, standardise and deduplicate an entity's raw extract without writing a silver table."""
    return standardise_and_deduplicate(read_extract(spark, data_dir, entity), entity)


def read_all_trusted(
    spark: SparkSession, data_dir: str, entities: tuple[Entity, ...] = ENTITIES
) -> EntityTables:
    """Return the standardised, deduplicated records for ``entities`` (all by default)."""
    return {entity: read_trusted(spark, data_dir, entity) for entity in entities}


def snapshot_trusted(
    spark: SparkSession, data_dir: str, entities: tuple[Entity, ...] = ENTITIES
) -> EntityTables:
    """Like `read_all_trusted`, but materialise the results in the shared scratch directory for repeated reads."""

    def materialise_entity(entity: Entity) -> DataFrame:
        return materialise(
            read_trusted(spark, data_dir, entity), entity.name, codec_for(entity.name)
        )

    return dict(zip(entities, map_concurrently(spark, materialise_entity, entities)))
