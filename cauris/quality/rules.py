"""The 33 data quality checks run on every warehouse build."""

from cauris.quality.checks import AcceptedValues, Check, NotNull, Relationship, Unique
from cauris.settings import CORRIDOR_TYPES, STATUSES, ZONES


def _primary_key_checks(model: str, column: str) -> tuple[Check, Check]:
    return NotNull(model, column), Unique(model, column)


WAREHOUSE_CHECKS: tuple[Check, ...] = (
    *_primary_key_checks("stg_transferts", "transfert_id"),
    AcceptedValues("stg_transferts", "statut", STATUSES),
    NotNull("stg_taux_change", "devise_cible"),
    NotNull("stg_taux_change", "taux"),
    *_primary_key_checks("dim_devises", "code_devise"),
    *_primary_key_checks("dim_corridor", "pays"),
    *_primary_key_checks("dim_canaux", "canal"),
    *_primary_key_checks("dim_temps", "date_id"),
    *_primary_key_checks("fct_transferts", "transfert_id"),
    NotNull("fct_transferts", "date_id"),
    AcceptedValues("fct_transferts", "statut", STATUSES),
    Relationship("fct_transferts", "devise_cible", "dim_devises", "code_devise"),
    Relationship("fct_transferts", "date_id", "dim_temps", "date_id"),
    Relationship("fct_transferts", "pays_cible", "dim_corridor", "pays"),
    Relationship("fct_transferts", "canal", "dim_canaux", "canal"),
    *_primary_key_checks("obt_transferts", "transfert_id"),
    NotNull("obt_transferts", "zone_cible"),
    AcceptedValues("obt_transferts", "zone_cible", ZONES),
    AcceptedValues("obt_transferts", "type_corridor", CORRIDOR_TYPES),
    NotNull("agg_taux_journalier", "date_id"),
    NotNull("agg_taux_journalier", "taux"),
    NotNull("agg_corridors", "pays_source"),
    NotNull("agg_corridors", "transferts"),
    NotNull("agg_couts_canal", "canal"),
    *_primary_key_checks("agg_impact_change", "devise_cible"),
)
