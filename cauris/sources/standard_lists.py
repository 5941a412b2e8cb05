"""Default country, currency and channel reference data, used when the input table is missing."""

REFERENCE_DATA = {
    # Label, ISO 3166 code, monetary zone and currency.
    "ref_pays": [
        ("Senegal", "SEN", "UEMOA", "XOF"),
        ("Cote d'Ivoire", "CIV", "UEMOA", "XOF"),
        ("Mali", "MLI", "UEMOA", "XOF"),
        ("Burkina Faso", "BFA", "UEMOA", "XOF"),
        ("Benin", "BEN", "UEMOA", "XOF"),
        ("Togo", "TGO", "UEMOA", "XOF"),
        ("Nigeria", "NGA", "ZMAO", "NGN"),
        ("Ghana", "GHA", "ZMAO", "GHS"),
    ],
    # Code, name and whether the currency is pegged to the euro.
    "ref_devises": [
        ("XOF", "Franc CFA (UEMOA)", True),
        ("NGN", "Naira nigérian", False),
        ("GHS", "Cedi ghanéen", False),
        ("EUR", "Euro", False),
    ],
    # Code and label.
    "ref_canaux": [
        ("mobile_money", "Mobile Money"),
        ("virement_bancaire", "Virement bancaire"),
        ("cash_pickup", "Retrait espèces"),
        ("carte", "Carte bancaire"),
    ],
}
