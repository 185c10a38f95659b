"""The feature schema shared by all jobs: column names, order and types."""

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# The scored sections of a 10-K: business, risk factors, management's discussion, market risk, controls.
SECTIONS = ("item1", "item1a", "item7", "item7a", "item9a")

# The sentiment categories of a financial lexicon.
CATEGORIES = (
    "positive",
    "negative",
    "uncertainty",
    "litigious",
    "constraining",
    "strong_modal",
    "weak_modal",
)

# The two sentiment models that have a feature column, and their labels in tie-breaking order.
MODELS = ("finbert", "polarity")
LABELS = ("negative", "neutral", "positive")

# The 12 per-section metrics, in the column order of the result files.
MODEL_SCORES = tuple(f"{model}_score" for model in MODELS)
METRICS = ("word_count", "avg_word_length", "reading_ease", *MODEL_SCORES, *CATEGORIES)
METRIC_TYPES = {
    metric: LongType() if metric == "word_count" else DoubleType() for metric in METRICS
}

# A wide feature row has 13 columns per section (name and metrics), followed by three key columns.
SECTION_CELL_TYPES = {"section": StringType(), **METRIC_TYPES}
FILING_KEY_TYPES = {"cik_code": StringType(), "year": IntegerType(), "date": DateType()}
FEATURE_SCHEMA = StructType(
    [
        *(
            StructField(f"{section}_{field}", dtype)
            for section in SECTIONS
            for field, dtype in SECTION_CELL_TYPES.items()
        ),
        *(StructField(key, dtype) for key, dtype in FILING_KEY_TYPES.items()),
    ]
)
FEATURE_COLUMNS = tuple(FEATURE_SCHEMA.fieldNames())

# The financial vendor's id columns other than the CIK: name, industry code, consolidation code, last available year.
COMPANY_IDS = (
    "ragione_sociale",
    "codice_nace",
    "codice_consolidamento",
    "ultimo_anno_disp",
)

# Vendor financials: revenue, operating profit, net income, assets, debt, current assets and liabilities, employees.
FIGURES = (
    "ricavi",
    "ebit",
    "utile_netto",
    "totale_attivo",
    "totale_debiti",
    "attivo_corrente",
    "passivo_corrente",
    "dipendenti",
)
RATIOS = ("roa", "leverage", "current_ratio", "turnover")
