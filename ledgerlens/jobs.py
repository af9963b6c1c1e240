"""Ready-to-run jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet dataset per table (card_ledger, raw_lines,
invoice_files, classifier_replies, ledger_edits, term_lists,
category_labels, merchant_aliases).  Jobs that write layers put them in a
fresh folder below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import tables as t
from ledgerlens.operators import categories, compare, filters, habits, installments, merchants, spend
from ledgerlens.operators.shaping import shape_ledger as _shape

# Budget limit used by the commitment reports.
BUDGET_LIMIT = 10000.0


SHAPED_FROM = (t.LEDGER, t.CATEGORY_LABELS, t.MERCHANT_ALIASES)


def shaped_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shaped ledger of ``data_dir``, read from its stored snapshot; new content is shaped and stored first."""
    from ledgerlens.plans.snapshot import current_snapshot
    return current_snapshot(spark, [t.table_path(data_dir, name) for name in SHAPED_FROM])


# --- shaping and selection -------------------------------------------------------------

def shape_ledger(spark, data_dir):
    """The silver ledger shaped for analysis (repeats dropped, labels, flags), without a snapshot."""
    return _shape(*(t.read_table(spark, data_dir, name) for name in SHAPED_FROM))


def shaped_ledger_snapshot(spark, data_dir):
    """Store the shaped ledger by invoice month and report what each month holds."""
    from ledgerlens.plans import snapshot
    from ledgerlens.session import new_work_dir
    from ledgerlens.sources.layers import LayerStore
    store = LayerStore(spark, new_work_dir(spark, "snapshot"))
    snapshot.store_snapshot(store, *(t.read_table(spark, data_dir, name) for name in SHAPED_FROM))
    return snapshot.snapshot_months(snapshot.read_snapshot(store))


def default_months(spark, data_dir, period: str = "12"):
    return filters.default_months(shaped_ledger(spark, data_dir), period)


def filter_transactions(spark, data_dir, spec: filters.FilterSpec | None = None):
    """Example selection: the 6 latest months, food and transport, net, searching 'corrida'."""
    shaped = shaped_ledger(spark, data_dir)
    if spec is None:
        spec = filters.FilterSpec(months=filters.default_months(shaped, "6"), categories=["food", "transport"],
                                  tx_type="net", method="all", search="corrida")
    return filters.apply_filters(shaped, spec).select(
        "line_id", "year_month", "id", "holder", "category", "cost", "is_installment", "is_payment", "is_refund")


def filter_options(spark, data_dir):
    return filters.filter_options(shaped_ledger(spark, data_dir))


# --- spending ------------------------------------------------------------------------------

def monthly_category_spend(spark, data_dir):
    return spend.monthly_category_spend(shaped_ledger(spark, data_dir))


def moving_average_spend(spark, data_dir, window: int = 3):
    return spend.moving_average_spend(shaped_ledger(spark, data_dir), window)


def spending_trend(spark, data_dir):
    return spend.spending_trend(shaped_ledger(spark, data_dir))


def kpi_summary(spark, data_dir):
    return spend.kpi_summary(shaped_ledger(spark, data_dir))


def category_spend(spark, data_dir, positive_only: bool = False):
    return spend.category_spend(shaped_ledger(spark, data_dir), positive_only)


def largest_purchases(spark, data_dir, n: int = 10):
    return spend.largest_purchases(shaped_ledger(spark, data_dir), n)


def invoice_totals(spark, data_dir):
    return spend.invoice_totals(shaped_ledger(spark, data_dir))


def latest_month_change(spark, data_dir):
    return spend.latest_month_change(shaped_ledger(spark, data_dir))


def month_pace_projection(spark, data_dir):
    return spend.month_pace_projection(shaped_ledger(spark, data_dir))


# --- comparisons ---------------------------------------------------------------------------

def year_over_year(spark, data_dir):
    return compare.year_over_year(shaped_ledger(spark, data_dir))


def _latest_effective_months(shaped, n):
    from ledgerlens.operators.shaping import effective
    return filters.default_months(effective(shaped), str(n))


def period_comparison_totals(spark, data_dir, selected=None):
    """Selected months default to the 3 latest months present."""
    shaped = shaped_ledger(spark, data_dir)
    return compare.period_comparison_totals(shaped, selected if selected is not None
                                            else _latest_effective_months(shaped, 3))


def period_comparison_by_category(spark, data_dir, selected=None):
    shaped = shaped_ledger(spark, data_dir)
    return compare.period_comparison_by_category(shaped, selected if selected is not None
                                                 else _latest_effective_months(shaped, 3))


# --- merchants -----------------------------------------------------------------------------

def top_merchants(spark, data_dir, n: int = 10):
    return merchants.top_merchants(shaped_ledger(spark, data_dir), n)


def recurring_merchants(spark, data_dir):
    return merchants.recurring_merchants(shaped_ledger(spark, data_dir))


def fixed_monthly_cost(spark, data_dir):
    return merchants.fixed_monthly_cost(merchants.recurring_merchants(shaped_ledger(spark, data_dir)))


def merchant_frequency_change(spark, data_dir):
    return merchants.merchant_frequency_change(shaped_ledger(spark, data_dir))


def uncategorized_merchants(spark, data_dir):
    return merchants.uncategorized_merchants(shaped_ledger(spark, data_dir))


def new_merchants(spark, data_dir, period: str = "3"):
    shaped = shaped_ledger(spark, data_dir)
    return merchants.new_merchants(shaped, filters.default_months(shaped, period))


def merchant_concentration(spark, data_dir):
    return merchants.merchant_concentration(shaped_ledger(spark, data_dir))


def merchant_alias_map(spark, data_dir):
    return merchants.merchant_alias_map(t.read_table(spark, data_dir, t.LEDGER),
                                        t.read_table(spark, data_dir, t.MERCHANT_ALIASES))


def suggest_merchant_aliases(spark, data_dir):
    from ledgerlens.operators.aliases import suggest_merchant_aliases as suggest
    return suggest(t.read_table(spark, data_dir, t.LEDGER), t.read_table(spark, data_dir, t.MERCHANT_ALIASES))


# --- categories ----------------------------------------------------------------------------

def category_ranking(spark, data_dir):
    return categories.category_ranking(shaped_ledger(spark, data_dir))


def category_month_history(spark, data_dir, category: str | None = None, period: str = "12"):
    shaped = shaped_ledger(spark, data_dir)
    return categories.category_month_history(shaped, filters.default_months(shaped, period), category)


def category_month_matrix(spark, data_dir, period: str = "12", top_n: int = 12):
    shaped = shaped_ledger(spark, data_dir)
    return categories.category_month_matrix(shaped, filters.default_months(shaped, period), top_n)


def category_momentum(spark, data_dir):
    return categories.category_momentum(shaped_ledger(spark, data_dir))


def spending_anomalies(spark, data_dir):
    return categories.spending_anomalies(shaped_ledger(spark, data_dir))


# --- habits --------------------------------------------------------------------------------

def weekday_spend(spark, data_dir):
    return habits.weekday_spend(shaped_ledger(spark, data_dir))


def category_weekday_profile(spark, data_dir):
    return habits.category_weekday_profile(shaped_ledger(spark, data_dir))


def ticket_bands(spark, data_dir):
    return habits.ticket_bands(shaped_ledger(spark, data_dir))


def payment_method_by_month(spark, data_dir, period: str = "all"):
    shaped = shaped_ledger(spark, data_dir)
    return habits.payment_method_by_month(shaped, filters.default_months(shaped, period))


def holder_month_spend(spark, data_dir, period: str = "all"):
    shaped = shaped_ledger(spark, data_dir)
    return habits.holder_month_spend(shaped, filters.default_months(shaped, period))


def habit_kpis(spark, data_dir, period: str = "all"):
    shaped = shaped_ledger(spark, data_dir)
    return habits.habit_kpis(shaped, filters.default_months(shaped, period))


def approx_ticket_quantiles(spark, data_dir):
    return habits.approx_ticket_quantiles(shaped_ledger(spark, data_dir))


def approx_merchant_reach(spark, data_dir):
    return habits.approx_merchant_reach(shaped_ledger(spark, data_dir))


# --- installments --------------------------------------------------------------------------

def future_installments(spark, data_dir):
    return installments.future_installments(shaped_ledger(spark, data_dir))


def future_commitment_by_month(spark, data_dir, limit: float = BUDGET_LIMIT):
    return installments.future_commitment_by_month(
        installments.future_installments(shaped_ledger(spark, data_dir)), limit)


def next_month_commitment(spark, data_dir, limit: float = BUDGET_LIMIT):
    return installments.next_month_commitment(
        installments.future_installments(shaped_ledger(spark, data_dir)), limit)


def audit_installment_plans(spark, data_dir):
    from ledgerlens.operators.audits import audit_installment_plans as audit
    return audit(shaped_ledger(spark, data_dir))


# --- display, exports and report tables ------------------------------------------------------

def transactions_table(spark, data_dir):
    from ledgerlens.plans import reports
    return reports.transactions_table(shaped_ledger(spark, data_dir))


def format_amounts(spark, data_dir):
    from ledgerlens.plans import reports
    return reports.format_amounts(shaped_ledger(spark, data_dir))


def export_selection_csv(spark, data_dir, out_path: str | None = None):
    """All months, net rows: writes the CSV file and returns the exported rows."""
    from ledgerlens.plans import reports
    from ledgerlens.session import new_work_dir
    shaped = shaped_ledger(spark, data_dir)
    rows = reports.export_rows(shaped, filters.FilterSpec(months=None, tx_type="net"))
    reports.write_export_csv(rows, out_path or f"{new_work_dir(spark, 'export')}/selection.csv")
    return rows


def export_full_ledger(spark, data_dir, out_path: str | None = None):
    """Write every line but payments with all its columns as gzipped CSV; returns the totals of each invoice date."""
    from ledgerlens.plans import reports
    from ledgerlens.session import new_work_dir
    rows = filters.apply_filters(shaped_ledger(spark, data_dir), filters.FilterSpec(months=None))
    reports.write_full_export(rows, out_path or f"{new_work_dir(spark, 'export')}/ledger", "gzip")
    return reports.invoice_date_totals(rows)


def invoice_month_report(spark, data_dir, limit: float = BUDGET_LIMIT):
    from ledgerlens.plans import reports
    return reports.invoice_month_report(shaped_ledger(spark, data_dir), limit)


def attention_insights(spark, data_dir, limit: float = BUDGET_LIMIT):
    from ledgerlens.plans import reports
    return reports.attention_insights(shaped_ledger(spark, data_dir), limit)


def dashboard_overview(spark, data_dir):
    from ledgerlens.plans import views
    return views.as_sections(views.dashboard_overview(shaped_ledger(spark, data_dir)))


def selection_overview(spark, data_dir, period: str = "12", initials: str = "ABC",
                       chosen: tuple[str, ...] = ("food", "groceries", "shopping", "transport"), limit: float = BUDGET_LIMIT):
    """Headline figures of some categories for the cardholders whose names begin with one of ``initials``."""
    from ledgerlens.plans import views
    shaped = shaped_ledger(spark, data_dir)
    holders = shaped.where(F.substring("holder", 1, 1).isin(list(initials))).select("holder").distinct()
    return views.selection_overview(shaped, period, holders, list(chosen), limit)


def category_detail(spark, data_dir, category: str | None = None):
    from ledgerlens.plans import views
    return views.as_sections(views.category_detail(shaped_ledger(spark, data_dir), category))


def watchlist_and_trend_views(spark, data_dir):
    from ledgerlens.plans import views
    return views.as_sections(views.watchlist_and_trend_views(shaped_ledger(spark, data_dir)))


# --- invoice ingest ----------------------------------------------------------------------------

def _files(spark, data_dir):
    return t.read_table(spark, data_dir, t.INVOICE_FILES)


def parse_invoice_files(spark, data_dir):
    from ledgerlens.sources.invoices import parse_invoice_contents
    return parse_invoice_contents(_files(spark, data_dir)).select(
        "upload_id", "line_no", "source_file", "invoice_date", "raw_date", "raw_id", "raw_portador",
        "raw_cost", "raw_installment")


def invoice_header_roles(spark, data_dir):
    from ledgerlens.sources.invoices import invoice_header_roles as roles
    return roles(_files(spark, data_dir))


def clean_raw_lines(spark, data_dir):
    from ledgerlens.operators.bronze import clean_raw_lines as clean
    return clean(t.read_table(spark, data_dir, t.RAW_LINES))


def quarantine_raw_lines(spark, data_dir):
    """Store the cells of the raw lines that couldn't be read in a quarantine table, and return them."""
    from ledgerlens.operators.audits import unreadable_cells
    store = layer_store(spark, data_dir, "quarantine")
    cells = unreadable_cells(store.read("raw"))
    store.schemas["quarantine"] = cells.schema
    store.commit(replaces={"quarantine": cells})
    return store.read("quarantine")


def bronze_row_key(spark, data_dir):
    """Identity key of every bronze line (row_seq, row_key)."""
    from ledgerlens.operators.bronze import clean_raw_lines as clean, with_row_key
    return with_row_key(clean(t.read_table(spark, data_dir, t.RAW_LINES))).select("row_seq", "row_key")


def import_batch_summary(spark, data_dir):
    from ledgerlens.operators.ingest import import_batch_summary as summary
    return summary(_files(spark, data_dir))


def layer_store(spark, data_dir, label: str, schemas=None):
    """A fresh layer store whose raw and silver layers start from the tables of ``data_dir``."""
    from ledgerlens.session import new_work_dir
    from ledgerlens.sources.layers import LayerStore
    store = LayerStore(spark, new_work_dir(spark, label), schemas)
    bases = {"raw": t.table_path(data_dir, t.RAW_LINES), "silver": t.table_path(data_dir, t.LEDGER)}
    store.create(bases={k: v for k, v in bases.items() if k in store.schemas})
    return store


def ingest_invoice_batch(spark, data_dir):
    from ledgerlens.operators.ingest import ingest_invoice_batch as ingest
    files = _files(spark, data_dir).orderBy("upload_id")
    return ingest(files, layer_store(spark, data_dir, "ingest"))


# --- categorization ------------------------------------------------------------------------------

def _bronze(spark, data_dir):
    from ledgerlens.operators.bronze import clean_raw_lines as clean
    return clean(t.read_table(spark, data_dir, t.RAW_LINES))


def _dictionary(spark, data_dir):
    from ledgerlens.sources.dictionary import load_term_dictionary as load
    return load(t.read_table(spark, data_dir, t.TERM_LISTS))


def load_term_dictionary(spark, data_dir):
    return _dictionary(spark, data_dir)


def dictionary_term_counts(spark, data_dir):
    from ledgerlens.sources.dictionary import dictionary_term_counts as counts
    return counts(_dictionary(spark, data_dir))


def learn_dictionary_terms(spark, data_dir):
    """Learn from the ledger's reasons; the new learned dictionary is written as a new file version."""
    from ledgerlens.operators.categorize import learn_dictionary_terms as learn
    from ledgerlens.session import new_work_dir
    from ledgerlens.sources.dictionary import dictionary_json
    learned = learn(_dictionary(spark, data_dir), t.read_table(spark, data_dir, t.LEDGER))
    out = new_work_dir(spark, "dictionary")
    dictionary_json(learned).write.text(f"{out}/learned")
    return learned


def history_category_match(spark, data_dir):
    from ledgerlens.operators import categorize
    return categorize.history_category_match(categorize.bronze_merchants(_bronze(spark, data_dir)),
                                             t.read_table(spark, data_dir, t.LEDGER))


def dictionary_category_match(spark, data_dir):
    from ledgerlens.operators import categorize
    return categorize.dictionary_category_match(categorize.bronze_merchants(_bronze(spark, data_dir)),
                                                _dictionary(spark, data_dir))


def match_merchants(spark, data_dir):
    from ledgerlens.operators import categorize
    return categorize.match_merchants(categorize.bronze_merchants(_bronze(spark, data_dir)),
                                      t.read_table(spark, data_dir, t.LEDGER), _dictionary(spark, data_dir))


def classifier_batches(spark, data_dir, batch_size: int = 25):
    from ledgerlens.operators import categorize
    return categorize.classifier_batches(match_merchants(spark, data_dir), batch_size)


def parse_classifier_replies(spark, data_dir):
    from ledgerlens.sources.replies import parse_classifier_replies as parse
    return parse(t.read_table(spark, data_dir, t.CLASSIFIER_REPLIES), t.read_table(spark, data_dir, t.CATEGORY_LABELS))


def similarity_categorize_merchants(spark, data_dir):
    from ledgerlens.operators import categorize
    ledger = t.read_table(spark, data_dir, t.LEDGER)
    unmatched = match_merchants(spark, data_dir).filter(F.col("categorized_by").isNull())
    labelled = categorize.history_categories(ledger)
    return categorize.similarity_categorize(unmatched, labelled)


def replay_classifier(spark, data_dir):
    """A classifier answering from the recorded replies: the latest reply naming each merchant."""
    from ledgerlens.operators.categorize import latest_reply_categories
    replies = t.read_table(spark, data_dir, t.CLASSIFIER_REPLIES)
    answers = latest_reply_categories(parse_classifier_replies(spark, data_dir), replies)
    return lambda chunk: chunk.select("id").join(answers, "id")


def repopulate_silver(spark, data_dir, batch_size: int = 25, store=None):
    """Rebuild silver; a ``store`` of an earlier run that was stopped is gone on with."""
    from ledgerlens.operators.maintenance import bronze_of_raw
    from ledgerlens.plans.refresh import REFRESH_SCHEMAS, repopulate_silver as rebuild
    store = store or layer_store(spark, data_dir, "repopulate", REFRESH_SCHEMAS)
    bronze = bronze_of_raw(t.read_table(spark, data_dir, t.RAW_LINES))
    rebuild(store, bronze, t.read_table(spark, data_dir, t.LEDGER), _dictionary(spark, data_dir),
            replay_classifier(spark, data_dir), batch_size)
    return store.read("silver")


# --- review and layer upkeep ---------------------------------------------------------------------

def review_queue(spark, data_dir):
    from ledgerlens.operators.review import review_queue as queue
    return queue(t.read_table(spark, data_dir, t.LEDGER))


def review_search(spark, data_dir, q: str = "atacad", category: str = "groceries"):
    from ledgerlens.operators.review import review_search as search
    return search(t.read_table(spark, data_dir, t.LEDGER), q, category)


def pending_bronze_lines(spark, data_dir):
    from ledgerlens.operators.review import pending_bronze_lines as pending
    return pending(_bronze(spark, data_dir), t.read_table(spark, data_dir, t.LEDGER))


def categorization_status(spark, data_dir):
    from ledgerlens.operators.review import categorization_status as status
    bronze = _bronze(spark, data_dir)
    ledger = t.read_table(spark, data_dir, t.LEDGER)
    return status(bronze, ledger, pending_bronze_lines(spark, data_dir), match_merchants(spark, data_dir))


def apply_ledger_edits(spark, data_dir):
    """Apply the edits and replace the stored silver layer with the result in one step."""
    from ledgerlens.operators.maintenance import apply_ledger_edits as apply
    store = layer_store(spark, data_dir, "edits")
    edited = apply(store.read("silver"), t.read_table(spark, data_dir, t.LEDGER_EDITS))
    store.replace("silver", edited.drop("edited"))
    return edited.select("line_id", "id", "cost", "category", "motivation", "categorized_by", "edited")


def dedup_layers(spark, data_dir):
    from ledgerlens.operators.maintenance import dedup_layers_in_store
    return dedup_layers_in_store(layer_store(spark, data_dir, "dedup"))


def replace_silver_table(spark, data_dir):
    from ledgerlens.operators.maintenance import dedup_silver
    store = layer_store(spark, data_dir, "replace")
    store.replace("silver", dedup_silver(store.read("silver")))
    return store.read("silver")


def create_layer_tables(spark, data_dir):
    """Create the layers (raw and silver starting from the tables) and describe what they hold."""
    store = layer_store(spark, data_dir, "layers")
    parts = []
    for layer in store.layers():
        df = store.read(layer)
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(layer).alias("layer"), F.array(*[F.lit(c) for c in df.columns]).alias("columns"), "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def refresh_all_layers(spark, data_dir):
    """Nightly run over the tables of ``data_dir``; returns (step, layer, rows) per write."""
    from ledgerlens.plans.refresh import REFRESH_SCHEMAS, nightly_refresh
    from ledgerlens.sources.layers import LayerStore
    store = layer_store(spark, data_dir, "refresh")
    rebuild = LayerStore(spark, f"{store.root}/rebuild", REFRESH_SCHEMAS)
    rebuild.create()
    report = nightly_refresh(
        store, rebuild, _files(spark, data_dir).orderBy("upload_id"), t.read_table(spark, data_dir, t.LEDGER_EDITS),
        t.read_table(spark, data_dir, t.CATEGORY_LABELS), t.read_table(spark, data_dir, t.MERCHANT_ALIASES),
        _dictionary(spark, data_dir), replay_classifier(spark, data_dir))
    return spark.createDataFrame(report, "step string, layer string, rows long")
