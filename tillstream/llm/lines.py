"""Remove boilerplate lines using templates mined with a fixed-depth log-parsing tree.

As in Drain (He et al., ICWS 2017), tokens containing a digit are masked up front, and each line is
routed to a *leaf* by its token count and leading tokens. Similar lines in a leaf share a template,
with wildcards at the positions where they differ. A *form* is a distinct masked line.

Drain compares each line with a leaf's clusters in arrival order, which cannot be distributed. This
module instead counts token frequencies per leaf and position, and groups lines by their most
frequent tokens. If a line's group is too small, it is compared with the lines that share its rarer
tokens. A line is therefore dropped if any sufficiently similar template is frequent, regardless of
its wildcard positions or the other lines in the leaf. Everything runs as Spark SQL.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    array_repeat,
    array_size,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    element_at,
    exists,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    row_number,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from tillstream.llm.frames import (
    WORD_PATTERN,
    pack_keyed_rows,
    select_keyed_texts,
    salted_join,
    save,
    words_of,
)

WILDCARD_TOKEN = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
_MAX_UNRESOLVED_PER_BUCKET = 16


@dataclass(frozen=True)
class TemplateRules:
    """Thresholds for matching lines to a template and for treating a template as frequent.

    Lines with the same token count and the same ``leading_tokens`` share a template if it retains
    at least ``min_constants`` tokens and a ``similarity`` fraction of the non-leading tokens. Lines
    that differ only in tokens containing digits always share a template.

    A template is frequent if it occurs in at least ``min_documents`` distinct texts. Exact
    duplicates count once, since they are not evidence of boilerplate. With ``keep_first``, the text
    with the smallest id keeps its lines, so one copy of an article with many near-duplicates remains.
    """

    min_documents: int = 5
    leading_tokens: int = 2
    similarity: float = 0.5
    min_constants: int = 4
    keep_first: bool = False


def remove_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Remove boilerplate and return ``doc_id, text, n_lines, n_dropped, dropped`` for each row.

    Texts are split on line feeds. ``text`` contains the retained lines, unchanged, and ``dropped``
    lists the zero-based ``line_no`` and ``template`` of each removed line. Blank lines are retained,
    and a line in which every token contains a digit only matches identical lines. A text becomes
    empty if all its lines are removed; a null text stays null and has zero lines. Duplicate rows
    are preserved, other columns are ignored, and an empty corpus returns no rows.
    """

    def describe_dropped_line(drop: Column) -> Column:
        def render_token(token: Column, position: Column) -> Column:
            return when(
                array_contains(drop["free"], position), WILDCARD_TOKEN
            ).otherwise(token)

        template = array_join(
            transform(_tokenize_line(get("lines", drop["line_no"])), render_token), " "
        )
        return struct(drop["line_no"].alias("line_no"), template.alias("template"))

    return _clean_documents(docs.select("doc_id", "text"), rules).select(
        "key.doc_id",
        "text",
        zeroifnull(array_size("lines")).cast("long").alias("n_lines"),
        F.size("drops").cast("long").alias("n_dropped"),
        transform("drops", describe_dropped_line).alias("dropped"),
    )


def drop_template_lines(
    docs: DataFrame, rules: TemplateRules = TemplateRules()
) -> DataFrame:
    """Return every input row, with ``text`` cleaned as in :func:`remove_template_lines`."""
    row = col("row").withField("text", col("text"))
    return _clean_documents(docs, rules).select(row.alias("row")).select("row.*")


def _clean_documents(docs: DataFrame, rules: TemplateRules) -> DataFrame:
    def slice_lines_between(prev_dropped: Column, next_dropped: Column) -> Column:
        return F.slice("lines", prev_dropped + 2, next_dropped - prev_dropped - 1)

    dropped_line_nos = col("drops.line_no")
    retained_slices = zip_with(
        array_prepend(dropped_line_nos, -1),
        array_append(dropped_line_nos, array_size("lines")),
        slice_lines_between,
    )
    lines = split(col("row.text").cast("string"), "\n")
    return (
        pack_keyed_rows(docs)
        .join(
            save(_find_lines_to_drop(select_keyed_texts(docs), rules), "line-drops"),
            "key",
            "left",
        )
        .withColumns({"lines": lines, "drops": coalesce("drops", array())})
        .withColumn("text", array_join(flatten(retained_slices), "\n"))
    )


def _mask_line(line: Column) -> Column:
    """Normalize whitespace to single spaces and replace tokens containing a digit with a wildcard."""
    has_constant = line.rlike(r"(?<!\S)[^\s0-9]++(?!\S)")
    masked = when(
        has_constant, regexp_replace(line, _TOKEN_WITH_DIGIT, WILDCARD_TOKEN)
    ).otherwise(line)
    # Fast path: most lines are already normalized, and tokenizing is the most expensive step.
    is_normalized = (
        ~line.contains("  ") & (trim(line) == line) & ~line.rlike(r"[0-9\x09-\x0D]")
    )
    return when(is_normalized, line).otherwise(concat_ws(" ", words_of(masked)))


def _tokenize_line(line: Column) -> Column:
    return split(_mask_line(line), " ")


def _route_lines(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``key, line_no, form, leaf`` per non-blank line. ``form`` hashes the masked line."""
    line = col("line")
    n_spaces = octet_length(line) - octet_length(replace(line, lit(" ")))
    leaf = xxhash64("n_tokens", substring_index(line, " ", rules.leading_tokens))
    return (
        texts.select("key", posexplode(split("text", "\n")).alias("line_no", "line"))
        .filter(line.rlike(WORD_PATTERN))
        .withColumn("line", _mask_line(line))
        .withColumn("n_tokens", n_spaces + 1)
        .select(
            "key",
            "line_no",
            xxhash64(line).alias("form"),
            leaf.alias("leaf"),
        )
    )


def _find_lines_to_drop(texts: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``key, drops``: each dropped line's ``line_no`` and wildcard positions (``free``)."""
    lines = save(_route_lines(texts, rules), "line-routes")
    # A cheap line count prunes most leaves before their distinct texts are counted.
    frequent_leaves = (
        lines.groupBy("leaf")
        .agg(
            F.count("*").alias("count"), (F.min("form") < F.max("form")).alias("varies")
        )
        .filter(col("count") >= rules.min_documents)
    )
    leaf_lines = save(
        salted_join(lines, frequent_leaves.drop("count"), ["leaf"], "key"),
        "line-members",
    )
    forms = save(_aggregate_forms(leaf_lines, rules), "line-forms")

    exact_templates = forms.filter(F.size("holders") >= rules.min_documents).select(
        "form",
        array().cast("array<int>").alias("free"),
        array_min("holders").alias("first"),
    )
    templates = (
        _mine_templates(_find_candidates(texts, forms.filter("varies"), rules), rules)
        .unionByName(exact_templates)
        .groupBy("form")
        .agg(F.max("free").alias("free"), F.min("first").alias("first"))
    )
    matched = salted_join(
        leaf_lines, save(templates, "line-templates"), ["form"], "key"
    )
    if rules.keep_first:
        matched = matched.filter("key.text_hash != first.text_hash")
    drops = sort_array(collect_list(struct("line_no", "free")))
    return matched.groupBy("key").agg(drops.alias("drops"))


def _first_n_per_group(
    rows: DataFrame, partition_cols: list[str], order: list[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per group. Spark applies the group limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order))
    return rows.withColumn("rank", rank).filter(col("rank") <= n).drop("rank")


def _aggregate_forms(leaf_lines: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return a ``sample`` line and the earliest distinct texts (``holders``) for each form.

    ``min_documents`` texts are enough to tell whether a template is frequent and where it first occurs.
    """
    doc_id = F.min(coalesce("key.doc_id", lit(2**63 - 1)))
    form_texts = (
        leaf_lines.groupBy("leaf", "varies", "form", "key.text_hash")
        .agg(doc_id.alias("doc_id"), F.min(struct("key", "line_no")).alias("sample"))
        .withColumn("holder", struct("doc_id", "text_hash"))
    )
    return (
        _first_n_per_group(
            form_texts, ["form"], ["holder"], max(rules.min_documents, 1)
        )
        .groupBy("leaf", "varies", "form")
        .agg(collect_list("holder").alias("holders"), F.min("sample").alias("sample"))
    )


def _is_similar(places: Column, rules: TemplateRules) -> Column:
    """Check whether a template retaining these positions is similar enough to the candidate."""
    n_constants = F.size(array_except(places, "masked"))
    return (F.size(places) >= col("needed")) & (n_constants >= rules.min_constants)


def _wildcard_positions(places: Column) -> Column:
    return array_except(sequence(lit(0), col("n_tokens") - 1), places).alias("free")


def _find_candidates(
    texts: DataFrame, forms: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return the forms with enough frequent tokens to match a frequent template.

    ``cells`` contains a hash of each token with its leaf and position. ``common`` lists the
    positions whose hash occurs in enough texts, by descending document frequency (``counts``), and
    ``masked`` lists those masked up front. A template must retain ``needed`` positions, including
    the leading ones.
    """

    def hash_token(token: Column, position: Column) -> Column:
        return xxhash64("leaf", position, token)

    samples = forms.groupBy("sample.key").agg(
        collect_list(struct("leaf", "form", "holders", "sample.line_no")).alias(
            "samples"
        )
    )
    n_trailing = col("n_tokens") - rules.leading_tokens
    sizes = sequence(lit(0), n_trailing)
    sizes_below_threshold = F.filter(
        sizes, lambda size: try_divide(size, n_trailing) < rules.similarity
    )
    masked_positions = transform(
        "tokens", lambda token, position: when(token == WILDCARD_TOKEN, position)
    )
    tokenized_forms = (
        texts.join(samples, "key")
        .withColumn("lines", split("text", "\n"))
        .select("lines", inline("samples"))
        .withColumn("tokens", _tokenize_line(get("lines", col("line_no"))))
        .withColumn("n_tokens", F.size("tokens"))
        .select(
            "form",
            "holders",
            "n_tokens",
            transform("tokens", hash_token).alias("cells"),
            array_compact(masked_positions).alias("masked"),
            (F.size(sizes_below_threshold) + rules.leading_tokens).alias("needed"),
        )
        .dropDuplicates(["form"])
    )
    tokenized_forms = save(tokenized_forms, "line-cells")
    doc_frequencies = (
        tokenized_forms.select("cells", explode("holders.text_hash").alias("text_hash"))
        .select("text_hash", explode("cells").alias("cell"))
        .groupBy("cell")
        .agg(count_distinct("text_hash").alias("texts"))
        .filter(col("texts") >= rules.min_documents)
    )
    token_hashes = tokenized_forms.select(
        "form", posexplode("cells").alias("place", "cell")
    )
    tokens_by_frequency = sort_array(
        collect_list(struct(-col("texts"), "place", "texts"))
    )
    ranked = (
        salted_join(
            token_hashes, save(doc_frequencies, "line-counts"), ["cell"], "form"
        )
        .groupBy("form")
        .agg(
            tokens_by_frequency["place"].alias("common"),
            tokens_by_frequency["texts"].alias("counts"),
        )
    )
    candidates = tokenized_forms.join(ranked, "form").filter(
        _is_similar(col("common"), rules)
    )
    return save(
        candidates.withColumn("core", _core_token_hash(rules)), "line-candidates"
    )


def _mine_templates(candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return ``form, free, first``: the candidates' frequent templates, each with an early text.

    Grouping resolves most forms, and comparing against a few likely matches resolves most of the
    rest. Any still unresolved fall back to an exact search over the forms that could share a
    frequent template with them.
    """
    templates = save(_find_dominant_templates(candidates, rules), "line-groups")
    for find_pairs in (_find_likely_pairs, _possible_pairs):
        matched_forms = templates.groupBy("form").agg(F.min("first").alias("first"))
        is_unresolved = col("first").isNull()
        if rules.keep_first:
            is_unresolved |= col("first") == array_min("holders")
        unresolved = save(
            candidates.join(matched_forms, "form", "left").filter(is_unresolved),
            "line-unsettled",
        )
        if unresolved.isEmpty():
            break
        overlaps = _compute_overlaps(
            unresolved, find_pairs(unresolved, candidates, rules), candidates, rules
        )
        templates = templates.unionByName(
            save(
                _templates_from_overlaps(unresolved, overlaps, rules), "line-regrouped"
            )
        )
    return templates


def _core_token_hash(rules: TemplateRules) -> Column:
    """Hash the top tokens a template requires, plus any more than half as frequent as the last."""
    last_constant = get(array_except("common", "masked"), rules.min_constants - 1)
    min_length = greatest("needed", array_position("common", last_constant).cast("int"))
    # Compute the threshold outside the lambda so it is not re-evaluated for every token.
    thresholds = array_repeat(get("counts", min_length - 1) / 2, F.size("counts"))
    above_threshold = zip_with(
        "counts", thresholds, lambda count, threshold: count > threshold
    )
    positions = F.slice("common", 1, F.size(array_remove(above_threshold, False)))
    return xxhash64(transform(positions, lambda position: get("cells", position)))


def _find_dominant_templates(candidates: DataFrame, rules: TemplateRules) -> DataFrame:
    """Find frequent templates by grouping forms on their ``core`` hash."""
    frequent_cores = (
        candidates.select("core", explode("holders").alias("holder"))
        .groupBy("core")
        .agg(
            count_distinct("holder.text_hash").alias("texts"),
            F.min("holder").alias("first"),
        )
        .filter(col("texts") >= rules.min_documents)
    )
    shared_positions = F.filter("votes", lambda vote: vote["forms"] == col("size"))[
        "place"
    ]
    core_positions = (
        candidates.select("core", "cells", explode("common").alias("place"))
        .withColumn("cell", get("cells", col("place")))
        .groupBy("core", "place")
        .agg(
            F.count("*").alias("forms"),
            (F.min("cell") == F.max("cell")).alias("agreed"),
        )
        .filter("agreed")
        .groupBy("core")
        .agg(
            F.max("forms").alias("size"),
            collect_list(struct("place", "forms")).alias("votes"),
        )
        .select("core", shared_positions.alias("places"))
    )
    forms = candidates.select("form", "core", "n_tokens")
    matched = salted_join(
        forms, frequent_cores.join(core_positions, "core"), ["core"], "form"
    )
    return matched.select("form", _wildcard_positions(col("places")), "first")


def _build_postings(candidates: DataFrame) -> DataFrame:
    earliest_text = array_min("holders").alias("since")
    return candidates.select(col("form").alias("other"), earliest_text, "cells").select(
        "other", "since", explode("cells").alias("cell")
    )


def _find_likely_pairs(
    forms: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return ``form, other`` for the first few candidates sharing a form's rarest frequent token.

    With ``keep_first``, a form that needs a match in an earlier text is often the first with that
    token, so it is also paired with the first few candidates that share the rarest token of its
    most frequent template.
    """
    positions = [element_at("common", -1)]
    if rules.keep_first:
        positions.append(
            get("common", greatest("needed", lit(rules.min_constants)) - 1)
        )
    token_hashes = array_distinct(
        array(*(get("cells", position) for position in positions))
    )
    probes = forms.select("form", explode(token_hashes).alias("cell"))
    postings = _build_postings(candidates).join(
        probes.select("cell").distinct(), "cell", "left_semi"
    )
    earliest_postings = _first_n_per_group(
        postings, ["cell"], ["since", "other"], rules.min_documents
    )
    return salted_join(probes, earliest_postings, ["cell"], "form").select(
        "form", "other"
    )


def _possible_pairs(
    forms: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return enough ``form, other`` pairs to find a frequent template for every form that has one.

    All forms matching a template share the bucket for its rarest token, the bucket for its two
    rarest, and so on. A bucket with many unresolved forms is split on an additional token, unless
    that would produce more pairs. Once a bucket's tokens are a template on their own, only its
    earliest texts are needed as representatives.
    """
    search_entries = save(
        _build_search_entries(forms, candidates, rules), "line-seekers"
    )
    entries = _expand_buckets(search_entries.select("*", "root.*"))
    # Most buckets have no unresolved form, and filtering them out is cheaper than aggregating them.
    entries = entries.join(
        entries.filter("before IS NOT NULL").select("bucket"), "bucket", "semi"
    )
    buckets = _find_viable_buckets(entries, rules)
    pairs = []
    while True:
        buckets = save(buckets.drop("parent"), "line-buckets")
        entries = salted_join(
            entries.drop("parent").hint("merge"), buckets, ["bucket"], "form"
        )
        entries = save(entries, "line-entries").hint("merge")
        oversized_buckets = buckets.filter("is_crowded").select(
            col("bucket").alias("parent"), "pairs"
        )
        pairs.append(
            _pair_within_buckets(
                entries.filter("NOT is_crowded"), search_entries, rules
            )
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.union, pairs).distinct()

        parent_entries = entries.filter("is_crowded").withColumn(
            "parent", col("bucket")
        )
        entries = _expand_buckets(
            parent_entries.join(search_entries.select("form", "tokens"), "form")
        )
        child_buckets = save(_find_viable_buckets(entries, rules), "line-parts")
        split_costs = child_buckets.groupBy("parent").agg(
            F.sum("pairs").alias("split_pairs")
        )
        unsplit_buckets = (
            oversized_buckets.join(split_costs, "parent")
            .filter("split_pairs > pairs")
            .select("parent")
        )
        pairs.append(
            _pair_within_buckets(
                parent_entries.join(unsplit_buckets, "parent", "left_semi"),
                search_entries,
                rules,
            )
        )
        buckets = child_buckets.join(unsplit_buckets, "parent", "left_anti")


def _build_search_entries(
    forms: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return each candidate's frequent non-leading ``tokens`` and its ``root`` bucket state.

    An unresolved form needs a template that occurs in a text earlier than ``before``. For all other
    forms, ``before`` is null.
    """

    def build_token_struct(position: Column) -> Column:
        is_constant = ~array_contains("masked", position)
        return struct(
            get("cells", position).alias("cell"), is_constant.alias("is_constant")
        )

    max_long = lit(2**63 - 1)
    upper_bound = coalesce(
        "first", struct(max_long.alias("doc_id"), max_long.alias("text_hash"))
    )
    min_length = greatest("needed", lit(max(rules.min_constants, 1)))
    leading = F.slice("common", 1, least(min_length - 1, lit(rules.leading_tokens)))
    root = struct(
        lit(0).cast("long").alias("bucket"),
        (F.size("common") - F.size("leading")).alias("unused"),
        (col("needed") - F.size("leading")).alias("places_due"),
        (rules.min_constants - F.size(array_except("leading", "masked"))).alias(
            "constants_due"
        ),
    )
    return (
        candidates.withColumn("leading", leading)
        .select(
            "form",
            "holders",
            array_min("holders").alias("since"),
            F.size("holders").alias("texts"),
            transform(array_except("common", "leading"), build_token_struct).alias(
                "tokens"
            ),
            root.alias("root"),
        )
        .join(forms.select("form", upper_bound.alias("before")), "form", "left")
    )


def _expand_buckets(entries: DataFrame) -> DataFrame:
    """Extend each entry's bucket with every more frequent token that can still complete a template.

    Only a form's first ``unused`` tokens are eligible. ``places_due`` and ``constants_due`` count
    the positions and constants that the template still requires.
    """
    n_required = greatest("places_due", "constants_due", lit(1))
    next_tokens = F.slice(
        "tokens", n_required, greatest(col("unused") - n_required + 1, lit(0))
    )
    is_constant = col("token.is_constant").cast("int")
    return (
        entries.select("*", posexplode(next_tokens).alias("skipped", "token"))
        .select(
            "form",
            "since",
            "texts",
            "before",
            col("bucket").alias("parent"),
            xxhash64("bucket", "token.cell").alias("bucket"),
            (n_required - 1 + col("skipped")).alias("unused"),
            (col("places_due") - 1).alias("places_due"),
            (col("constants_due") - is_constant).alias("constants_due"),
        )
        .hint("merge")
    )


def _find_viable_buckets(entries: DataFrame, rules: TemplateRules) -> DataFrame:
    """Return the buckets that could resolve a form, with their estimated number of ``pairs``."""
    is_oversized = col("open") > _MAX_UNRESOLVED_PER_BUCKET
    is_template = col("due") <= 0
    pairs_per_form = when(is_template, rules.min_documents).otherwise(col("forms"))
    return (
        entries.groupBy("parent", "bucket")
        .agg(
            F.count("*").alias("forms"),
            F.count("before").alias("open"),
            F.sum("texts").alias("texts"),
            F.max(greatest("places_due", "constants_due")).alias("due"),
            (F.min("since") < F.max("before")).alias("has_earlier"),
        )
        .filter(col("has_earlier") & (col("texts") >= rules.min_documents))
        .select(
            "parent",
            "bucket",
            (col("open") * pairs_per_form).alias("pairs"),
            (is_oversized & ~is_template).alias("is_crowded"),
            (is_oversized & is_template).alias("is_abridged"),
        )
    )


def _pair_within_buckets(
    entries: DataFrame, search_entries: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return ``form, other`` pairs per bucket, using only its earliest texts if ``is_abridged``."""
    bucket_texts = (
        entries.filter("is_abridged")
        .join(search_entries.select("form", "holders"), "form")
        .select("bucket", "form", explode("holders").alias("holder"))
        .groupBy("bucket", "holder")
        .agg(F.min("form").alias("form"))
    )
    earliest_forms = _first_n_per_group(
        bucket_texts, ["bucket"], ["holder"], rules.min_documents
    ).select("bucket", "form")
    other_forms = (
        entries.filter("NOT is_abridged").select("bucket", "form").union(earliest_forms)
    )
    probes = entries.filter("before IS NOT NULL").select("bucket", "form")
    return probes.join(other_forms.toDF("bucket", "other"), "bucket").select(
        "form", "other"
    )


def _compute_overlaps(
    forms: DataFrame, pairs: DataFrame, candidates: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return ``form, places, holders``: matching positions and earliest texts of similar forms."""

    def tokens_match(position: Column) -> Column:
        return get("cells", position) == get("other_cells", position)

    other_forms = candidates.selectExpr(
        "form AS other", "cells AS other_cells", "holders AS texts"
    )
    overlap_texts = (
        pairs.filter("form != other")
        .join(other_forms, "other")
        .join(forms, "form")
        .withColumn("places", F.filter("common", tokens_match))
        .filter(_is_similar(col("places"), rules))
        .select("form", "first", "places", explode("texts").alias("holder"))
        .distinct()
    )
    overlaps = (
        _first_n_per_group(
            overlap_texts, ["form", "places"], ["holder"], rules.min_documents
        )
        .groupBy("form", "first", "places")
        .agg(sort_array(collect_list("holder")).alias("holders"))
    )
    if rules.keep_first:
        # If a form already has a frequent template, only an earlier text can improve the result.
        overlaps = save(overlaps, "line-overlaps")
        improvable_forms = overlaps.filter(
            "first IS NULL OR holders[0] < first"
        ).select("form")
        overlaps = overlaps.join(improvable_forms, "form", "left_semi")
    return overlaps.drop("first")


def _templates_from_overlaps(
    forms: DataFrame, overlaps: DataFrame, rules: TemplateRules
) -> DataFrame:
    """Return a frequent template for each form that has one.

    A form's overlaps are merged, largest first, in every combination that remains similar to the
    form, until one occurs in enough texts. With ``keep_first``, a template that occurs in an
    earlier text is preferred.
    """

    def is_frequent(template: Column) -> Column:
        return F.size(template["holders"]) >= rules.min_documents

    def merge_overlap(template: Column, overlap: Column) -> Column:
        return struct(
            array_intersect(template["places"], overlap["places"]).alias("places"),
            array_union(template["holders"], overlap["holders"]).alias("holders"),
        )

    def generalize_templates(templates: Column, overlap: Column) -> Column:
        def adds_new_texts(template: Column) -> Column:
            return F.size(array_except(overlap["holders"], template["holders"])) > 0

        generalized = transform(
            F.filter(templates, adds_new_texts),
            lambda template: merge_overlap(template, overlap),
        )
        generalized = F.filter(
            generalized, lambda template: _is_similar(template["places"], rules)
        )
        return when(exists(templates, is_frequent), templates).otherwise(
            concat(templates, generalized)
        )

    def find_frequent_template(seeds: Column) -> Column:
        return get(
            F.filter(aggregate("overlaps", seeds, generalize_templates), is_frequent), 0
        )

    base_template = struct(col("common").alias("places"), "holders")
    template = find_frequent_template(array(base_template))
    if rules.keep_first:
        earlier_overlaps = F.filter(
            "overlaps", lambda overlap: overlap["holders"][0] < array_min("holders")
        )
        seeds = transform(
            earlier_overlaps, lambda overlap: merge_overlap(base_template, overlap)
        )
        template = coalesce(find_frequent_template(seeds), template)
    overlaps_by_size = sort_array(
        collect_list(struct(-F.size("places"), "places", "holders"))
    )
    return (
        forms.join(
            overlaps.groupBy("form").agg(overlaps_by_size.alias("overlaps")), "form"
        )
        .select("form", "n_tokens", inline(array_compact(array(template))))
        .select(
            "form",
            _wildcard_positions(col("places")),
            array_min("holders").alias("first"),
        )
    )
