"""Mappings between Silver's English column names and the Portuguese names used by analysts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from soletra.schema import LEVEL_COLUMNS, TARGET_BAND, TARGET_YEARS

# English-to-Portuguese mappings for assessment measures and for target column prefixes and suffixes.
RESULT_MEASURES = {
    "literacy_rate": "taxa_alfabetizacao",
    "avg_portuguese_score": "media_portugues",
    **{
        column: f"proporcao_aluno_nivel_{level}"
        for level, column in enumerate(LEVEL_COLUMNS)
    },
}
_TARGET_PREFIXES = {
    "municipality": "meta_municipio",
    "state": "meta_uf",
    "national": "meta_nacional",
}
_TARGET_SUFFIXES = {
    "base_rate": "taxa_base",
    "participation_rate": "percentual_participacao",
    **{f"literacy_{year}": f"alfabetizacao_{year}" for year in TARGET_YEARS},
}
PORTUGUESE_NAMES = {
    "municipality_id": "id_municipio",
    "year": "ano",
    "state_code": "sigla_uf",
    "municipality_name": "nome_municipio",
    "state_name": "nome_uf",
    "region": "regiao",
    "source": "fonte",
    "state_indicator_literacy_rate": "taxa_alfabetizacao_uf",
    TARGET_BAND: "meta_municipio_nivel_alfabetizacao",
    **RESULT_MEASURES,
    **{
        f"{level}_target_{english}": f"{prefix}_{portuguese}"
        for level, prefix in _TARGET_PREFIXES.items()
        for english, portuguese in _TARGET_SUFFIXES.items()
    },
}
ENGLISH_NAMES = {
    portuguese: english for english, portuguese in PORTUGUESE_NAMES.items()
}


def translate(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns using `mapping`, skipping any whose new name already exists so the operation is idempotent."""
    columns = df.columns
    renamed_columns = [
        mapping[name] if name in mapping and mapping[name] not in columns else name
        for name in columns
    ]
    return df if renamed_columns == columns else df.toDF(*renamed_columns)
