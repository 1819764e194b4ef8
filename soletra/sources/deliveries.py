"""Definitions of the seven source tables in a delivery and resolution of their input files."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from soletra.schema import LONG, TARGET_YEARS, TEXT, table_schema
from soletra.sources.translation import RESULT_MEASURES

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SourceTable:
    """A raw source table. Files matching `short_stem` take precedence over files matching `export_stem`."""

    name: str
    short_stem: str
    export_stem: str
    columns: tuple[str, ...]
    required: bool = True

    @property
    def schema(self) -> StructType:
        """The Bronze schema: the source line number, followed by every column as a string."""
        return table_schema(line_no=LONG, **dict.fromkeys(self.columns, TEXT))


_BASE_COLUMNS = ("ano", "taxa_alfabetizacao", "percentual_participacao")
_TARGET_COLUMNS = tuple(f"meta_alfabetizacao_{year}" for year in TARGET_YEARS)
_ASSESSMENT_COLUMNS = ("serie", "rede", *RESULT_MEASURES.values())

# Table names, accepted file stems and source columns of the published data.
STATES = SourceTable(
    "states", "sigla_uf", "br_bd_diretorios_brasil_uf", ("sigla", "nome", "regiao")
)
MUNICIPALITIES = SourceTable(
    "municipalities",
    "municipios",
    "br_bd_diretorios_brasil_municipio",
    ("id_municipio", "sigla_uf", "nome", "nome_uf", "nome_regiao"),
)
NATIONAL_TARGETS = SourceTable(
    "national_targets",
    "metas_nacionais",
    "br_inep_avaliacao_alfabetizacao_meta_alfabetizacao_brasil",
    (*_BASE_COLUMNS, *_TARGET_COLUMNS),
)
STATE_TARGETS = SourceTable(
    "state_targets",
    "metas_uf",
    "br_inep_avaliacao_alfabetizacao_meta_alfabetizacao_uf",
    ("sigla_uf", *_BASE_COLUMNS, *_TARGET_COLUMNS),
)
MUNICIPALITY_TARGETS = SourceTable(
    "municipality_targets",
    "metas_municipio",
    "br_inep_avaliacao_alfabetizacao_meta_alfabetizacao_municipio",
    ("id_municipio", *_BASE_COLUMNS, "nivel_alfabetizacao", *_TARGET_COLUMNS),
)
MUNICIPALITY_RESULTS = SourceTable(
    "child_literacy_indicator",
    "indicador_crianca_alfabetizada",
    "br_inep_avaliacao_alfabetizacao_municipio",
    ("ano", "id_municipio", *_ASSESSMENT_COLUMNS),
)
STATE_RESULTS = SourceTable(
    "child_literacy_indicator_uf",
    "indicador_crianca_alfabetizada_uf",
    "br_inep_avaliacao_alfabetizacao_uf",
    ("ano", "sigla_uf", *_ASSESSMENT_COLUMNS),
    required=False,
)
SOURCE_TABLES = (
    STATES,
    MUNICIPALITIES,
    NATIONAL_TARGETS,
    STATE_TARGETS,
    MUNICIPALITY_TARGETS,
    MUNICIPALITY_RESULTS,
    STATE_RESULTS,
)


def resolve_files(files_df: DataFrame) -> DataFrame:
    """Count the candidate files for each `folder` and source table, and select the first by name and id.

    Reads only `folder`, `file_name` and `file_id`, never the file contents.
    """
    match_exprs = ", ".join(
        f"""struct('{table.name}' AS table_name, {table.required} AS is_required, CASE
            WHEN startswith(file_name, '{table.short_stem}.csv') THEN 1
            WHEN startswith(file_name, '{table.export_stem}.csv') THEN 2
        END AS preference)""" for table in SOURCE_TABLES
    )
    return (
        files_df.selectExpr(
            "folder", "file_name", "file_id", f"inline(array({match_exprs}))"
        )
        .groupBy("folder", "table_name", "is_required")
        .agg(
            F.expr(
                "IF(min(preference) = 1, count_if(preference = 1), count(preference)) AS candidates"
            ),
            F.expr(
                "min(struct(preference, file_name, file_id)) FILTER (WHERE preference IS NOT NULL) AS chosen"
            ),
        )
        .select(
            "folder",
            "table_name",
            "is_required",
            "candidates",
            "chosen.file_id",
            "chosen.file_name",
        )
    )


def warn_of_ambiguous_files(resolved_df: DataFrame) -> None:
    """Log a warning with the number of tables that matched more than one file, if any."""
    summary = (
        resolved_df.filter("candidates > 1")
        .selectExpr(
            "count(*) AS tables", "min(concat(folder, '/', file_name)) AS example"
        )
        .first()
    )
    if summary.tables:
        log.warning(
            "several files match for %d tables; the first by name is used, such as %s",
            *summary,
        )
