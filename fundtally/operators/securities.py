"""Entity resolution for instruments that funds report under different names and identifiers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    greatest,
    instr,
    least,
    lit,
    min_by,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from fundtally.functions.columns import all_not_null
from fundtally.functions.identifiers import (
    normalize_code,
    clean_name,
    clean_sedol,
    name_words,
)
from fundtally.graphs.components import connected_components
from fundtally.operators.positions import SECURITY_KEYS, is_equity, is_known_security
from fundtally.operators.similarity import find_similar_pairs
from fundtally.operators.skew import join_lookup
from fundtally.schemas import BONDS
from fundtally.workspace import checkpoint


def security_master(positions: DataFrame) -> DataFrame:
    """Build one record per security with its most frequently reported name, SEDOL and ISIN."""
    fields = ["security_name", "sedol", "isin", "fund"]
    raw_counts = (
        positions.filter(is_known_security())
        .unpivot(SECURITY_KEYS, fields, "field", "value")
        .groupBy(*SECURITY_KEYS, "field", "value")
        .count()
    )
    field = col("field")
    cleaned_value = when(field == "security_name", clean_name("value")).otherwise(
        col("value")
    )
    value_counts = raw_counts.groupBy(
        *SECURITY_KEYS, "field", cleaned_value.alias("value")
    ).agg(F.sum("count").alias("votes"))

    def has_value(field_name: str) -> Column:
        return (field == field_name) & all_not_null("value")

    def get_most_frequent(field_name: str) -> Column:
        return min_by(
            "value", when(has_value(field_name), struct(-col("votes"), "value"))
        )

    return value_counts.groupBy(SECURITY_KEYS).agg(
        get_most_frequent("security_name").alias("name"),
        get_most_frequent("sedol").alias("sedol"),
        get_most_frequent("isin").alias("isin"),
        count_if(has_value("security_name")).alias("name_variants"),
        count_if(has_value("fund")).alias("funds"),
    )


def link_bond_identifiers(positions: DataFrame) -> DataFrame:
    """Group the ISINs and SEDOLs that belong to the same bond using connected components.

    Identifiers that appear in the same row are linked transitively. Each bond is keyed by the ISIN
    that sorts first.
    """
    bonds = positions.filter(col("financial_type") == BONDS)
    identifiers = bonds.select("symbol", "isin", "sedol").distinct()

    def build_node_id(kind: str, identifier: Column) -> Column:
        return concat(lit(f"{kind}:"), identifier)

    def extract_identifier(node_col: str) -> Column:
        return substr(node_col, instr(node_col, ":") + 1)

    symbol_node = build_node_id("ISIN", normalize_code("symbol"))
    nodes = array(
        symbol_node,
        build_node_id("ISIN", normalize_code("isin")),
        build_node_id("SEDOL", clean_sedol("sedol")),
    )
    edges = identifiers.select(symbol_node.alias("node"), explode(nodes).alias("other"))
    components = connected_components(edges.filter(all_not_null("node", "other")))
    component_sizes = components.groupBy("component").agg(count("*").alias("bond_size"))
    return join_lookup(components, component_sizes, ["component"]).select(
        substring_index("node", ":", 1).alias("kind"),
        extract_identifier("node").alias("identifier"),
        extract_identifier("component").alias("bond_key"),
        "bond_size",
    )


def match_unpriced_equities(
    positions: DataFrame, equity_prices: DataFrame, threshold: float = 0.7
) -> DataFrame:
    """Match each ticker missing from the feed to the priced ticker with the most similar name.

    A ticker's name comes from its position with the lowest id. Names are compared as token sets.
    """
    priced_symbols = equity_prices.select(
        "symbol", lit(True).alias("priced")
    ).distinct()
    tokens = (
        positions.filter(is_equity() & all_not_null("symbol", "security_name"))
        .groupBy("symbol", "security_name")
        .agg(F.min("id").alias("id"))
        .groupBy("symbol")
        .agg(name_words(min_by("security_name", "id")).alias("words"))
        .join(priced_symbols, "symbol", "left")
        .select(
            struct(all_not_null("priced").alias("priced"), "symbol").alias("owner"),
            explode("words").alias("token"),
        )
        .transform(checkpoint)
    )
    tickers = checkpoint(_with_representatives(tokens))
    representatives = tickers.filter(col("owner") == col("stand_in"))
    is_priced = col("owner.priced")
    search_tokens = tokens.join(representatives, "owner", "left_semi")
    search_tokens = search_tokens.withColumns(
        {"side": is_priced, "meets": array(~is_priced)}
    )
    # Unpriced owners sort before priced ones, so the greater of each pair is the priced ticker.
    suggested_symbol = greatest("left", "right")["symbol"]
    best_matches = (
        find_similar_pairs(search_tokens, threshold)
        .groupBy(least("left", "right").alias("stand_in"))
        .agg(
            min_by(
                suggested_symbol, struct(-col("similarity"), suggested_symbol)
            ).alias("suggested"),
            F.max("similarity").alias("similarity"),
        )
    )
    return join_lookup(tickers, best_matches, ["stand_in"]).select(
        "owner.symbol", col("suggested").alias("suggested_symbol"), "similarity"
    )


def _with_representatives(tokens: DataFrame) -> DataFrame:
    """Map each ticker to a representative (``stand_in``), the first equivalent ticker in sort order.

    Only tokens that occur in both priced and unpriced names can be shared. Names on the same side
    with the same shared tokens and token count have identical similarity scores, so they are
    searched only once (for example, a product range whose names differ only by a serial number).
    """
    is_priced = col("owner.priced")
    vocabulary = tokens.groupBy("token").agg(
        (F.min(is_priced) < F.max(is_priced)).alias("on_both_sides")
    )
    shared_tokens = sort_array(collect_list(when(col("on_both_sides"), col("token"))))
    signatures = (
        join_lookup(tokens, vocabulary, ["token"])
        .groupBy("owner")
        .agg(struct(is_priced, count("*"), shared_tokens).alias("likeness"))
    )
    representatives = signatures.groupBy("likeness").agg(
        F.min("owner").alias("stand_in")
    )
    return join_lookup(signatures, representatives, ["likeness"]).select(
        "owner", "stand_in"
    )
