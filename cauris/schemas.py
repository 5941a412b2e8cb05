"""Explicit schemas for all input tables.

Schema inference is avoided because it could read a value such as "12:36:22" as a time in one
load and as a string in the next.
"""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from cauris.settings import INDICATOR_COLUMNS

MONEY = DecimalType(38, 9)
_TEXT = StringType()


def _required_field(name: str, data_type: DataType = _TEXT) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional_field(name: str, data_type: DataType = _TEXT) -> StructField:
    return StructField(name, data_type, nullable=True)


# Schema that a landed record must satisfy to be loaded as a transfer.
TRANSFER_SCHEMA = StructType(
    [
        _required_field("transfert_id"),
        _required_field("date_transfert", DateType()),
        _optional_field("heure_transfert"),
        _required_field("pays_source"),
        _required_field("pays_cible"),
        _required_field("devise_source"),
        _required_field("devise_cible"),
        _required_field("canal"),
        _required_field("montant_source_xof", MONEY),
        _required_field("frais_transaction_xof", MONEY),
        _required_field("statut"),
    ]
)
TRANSFER_COLUMNS = TRANSFER_SCHEMA.fieldNames()

# Stored transfer schema, with the landing timestamp and lineage columns (source batch and line).
# The lineage columns are null for historical data loaded outside this pipeline.
LOADED_TRANSFER_SCHEMA = StructType(
    [
        *TRANSFER_SCHEMA,
        _required_field("charge_le", TimestampType()),
        _optional_field("batch_id", LongType()),
        _optional_field("line_no", IntegerType()),
    ]
)

# Schema that a fetched quote must satisfy to be loaded as a rate.
RATE_SCHEMA = StructType(
    [
        _required_field("date_taux", DateType()),
        _required_field("devise_base"),
        _required_field("devise_cible"),
        _required_field("taux", MONEY),
        _required_field("recupere_le", TimestampType()),
    ]
)
RATE_COLUMNS = RATE_SCHEMA.fieldNames()

# Stored rate schema, with the source response ID for lineage.
LOADED_RATE_SCHEMA = StructType(
    [*RATE_SCHEMA, _optional_field("response_id", LongType())]
)

# Required fields are enforced at load time. Tables loaded by other means may still contain
# nulls in those fields, and Spark reads every stored column as nullable.
TABLE_SCHEMAS = {
    "transferts": StructType(
        [*TRANSFER_SCHEMA, _required_field("charge_le", TimestampType())]
    ),
    "taux_change": RATE_SCHEMA,
    "transfer_batches": StructType(
        [
            _required_field("batch_id", LongType()),
            _required_field("line_no", IntegerType()),
            _required_field("landed_at", TimestampType()),
            _optional_field("payload"),
        ]
    ),
    "rate_responses": StructType(
        [
            _required_field("response_id", LongType()),
            _required_field("kind"),
            _optional_field("status", IntegerType()),
            _optional_field("body"),
            _required_field("fetched_at", TimestampType()),
        ]
    ),
    "indicator_responses": StructType(
        [
            _required_field("response_id", LongType()),
            _required_field("indicator"),
            _optional_field("status", IntegerType()),
            _optional_field("body"),
            _required_field("fetched_at", TimestampType()),
        ]
    ),
    "wb_remittances": StructType(
        [
            _required_field("pays_iso3"),
            _required_field("pays"),
            _required_field("annee", LongType()),
            *(
                _optional_field(name, DoubleType())
                for name in INDICATOR_COLUMNS.values()
            ),
            _required_field("recupere_le", TimestampType()),
        ]
    ),
    "ref_pays": StructType(
        [_required_field(name) for name in ("pays", "pays_iso3", "zone", "devise")]
    ),
    "ref_devises": StructType(
        [
            _required_field("code_devise"),
            _required_field("nom"),
            _required_field("parite_fixe_eur", BooleanType()),
        ]
    ),
    "ref_canaux": StructType([_required_field("canal"), _required_field("libelle")]),
}
