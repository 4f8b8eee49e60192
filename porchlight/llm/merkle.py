"""Document fingerprints as Merkle trees, using only built-in Spark functions.

A document is a list of sections and a section is a list of paragraphs. Sentences are the leaves, so that an edit can
be located even in a text without line breaks. Every node has a SHA-256 ``hash`` and its length in ``chars``; internal
nodes also have ``children``. Equal roots mean equal texts; otherwise only the differing subtrees are traversed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from porchlight.llm.arrays import split_array_before, let, running_sum, total

# Both patterns match every character, so concatenating the leaves reproduces the text exactly.
_PARAGRAPH = r"[^\n]++\n*+|\n++"
_SENTENCE = r"[^.!?。]++[.!?。]*+\s*+|[.!?。]++\s*+"
_HEADING = r"^#{1,6} "
_LEVELS_BELOW_ROOT = 3


def merkle_tree(text: Column, section_paragraphs: int = 8) -> Column:
    """Build the Merkle tree of a text, treating null as empty.

    A section starts at each Markdown heading, and at about one in ``section_paragraphs`` paragraphs, chosen by hash.
    Because the boundaries are content-defined, inserting a paragraph leaves the other sections unchanged.
    """

    def build_leaf(sentence: Column) -> Column:
        return F.struct(
            _hash_node("sentence", sentence).alias("hash"),
            F.length(sentence).cast("long").alias("chars"),
        )

    def build_paragraph(line: Column) -> Column:
        return _build_parent_node(
            "paragraph",
            F.transform(F.regexp_extract_all(line, F.lit(_SENTENCE), 0), build_leaf),
        )

    def build_document(lines: Column, paragraphs: Column) -> Column:
        def is_section_start(index: Column) -> Column:
            return lines[index].rlike(_HEADING) | (
                F.crc32(paragraphs[index]["hash"]) % section_paragraphs == 0
            )

        sections = F.transform(
            split_array_before(paragraphs, is_section_start),
            lambda group: _build_parent_node("section", group),
        )
        return _build_parent_node("document", sections)

    return let(
        F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_PARAGRAPH), 0),
        lambda lines: let(
            F.transform(lines, build_paragraph),
            lambda paragraphs: build_document(lines, paragraphs),
        ),
    )


def fingerprint_documents(
    docs: DataFrame, text_col: str = "text", section_paragraphs: int = 8
) -> DataFrame:
    """Add the columns ``merkle_tree`` and ``fingerprint`` (the root hash in hex).

    Texts are never truncated, null is treated as empty, and no rows are dropped, so duplicate rows and equal
    texts have the same fingerprint. No shuffle is required.
    """
    trees = docs.withColumn(
        "merkle_tree", merkle_tree(F.col(text_col), section_paragraphs)
    )
    return trees.withColumn("fingerprint", F.col("merkle_tree")["hash"])


def compare_trees(
    pairs: DataFrame, old_col: str, new_col: str, output_col: str = "edits"
) -> DataFrame:
    """Diff the trees in two columns, without reading their texts, and add the result as ``output_col``.

    The result has the spans (``start``, ``end``, in code points) ``removed`` from the old text and ``added`` to the new
    one, and the similarity score ``likeness``: the fraction of characters in both texts outside those spans, or 1 for
    two empty texts. A node that only moved is not an edit. If a node occurs more often on one side, its later
    occurrences count as the edit. The result is null if either tree is null.
    """

    def wrap_root(tree_col: str) -> Column:
        return F.array(
            F.struct(
                F.col(tree_col).alias("node"), F.lit(0).cast("long").alias("start")
            )
        )

    def prune_matched(state: Column) -> Column:
        return _build_diff_state(
            _find_unmatched_nodes(state["old"], state["new"]),
            _find_unmatched_nodes(state["new"], state["old"]),
            state["chars"],
        )

    def expand_children(state: Column) -> Column:
        return _build_diff_state(
            _children_with_offsets(state["old"]),
            _children_with_offsets(state["new"]),
            state["chars"],
        )

    def summarize_edits(leaves: Column) -> Column:
        changed_chars = total(F.concat(leaves["old"], leaves["new"])["node"]["chars"])
        similarity = (1 - changed_chars / F.greatest(leaves["chars"], F.lit(1))).alias(
            "likeness"
        )
        spans = _merge_adjacent_spans(leaves["old"]).alias(
            "removed"
        ), _merge_adjacent_spans(leaves["new"]).alias("added")
        return F.when(leaves["chars"].isNotNull(), F.struct(*spans, similarity))

    diff_df = pairs.withColumn(
        output_col,
        _build_diff_state(
            wrap_root(old_col),
            wrap_root(new_col),
            F.col(old_col)["chars"] + F.col(new_col)["chars"],
        ),
    )
    for step in [
        prune_matched,
        *[expand_children, prune_matched] * _LEVELS_BELOW_ROOT,
        summarize_edits,
    ]:
        diff_df = diff_df.withColumn(output_col, let(F.col(output_col), step))
    return diff_df


def _hash_node(level: str, content: Column) -> Column:
    """Hash the content with a level prefix for domain separation, so no text can collide with an internal node."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _build_parent_node(level: str, children: Column) -> Column:
    def build_node(child_nodes: Column) -> Column:
        digest = _hash_node(level, F.array_join(child_nodes["hash"], ""))
        return F.struct(
            digest.alias("hash"),
            total(child_nodes["chars"]).alias("chars"),
            child_nodes.alias("children"),
        )

    return let(children, build_node)


def _build_diff_state(
    old_nodes: Column, new_nodes: Column, total_chars: Column
) -> Column:
    """Build a struct of the nodes left to compare on each side and the combined length of both texts."""
    return F.struct(
        old_nodes.alias("old"), new_nodes.alias("new"), total_chars.alias("chars")
    )


def _children_with_offsets(parents: Column) -> Column:
    """Expand (``node``, ``start``) structs into their children, each with its own ``start`` offset in the text."""

    def expand_parent(parent: Column) -> Column:
        children = parent["node"]["children"]
        return F.zip_with(
            children,
            running_sum(children["chars"]),
            lambda child, end: F.struct(
                child.alias("node"),
                (parent["start"] + end - child["chars"]).alias("start"),
            ),
        )

    return F.flatten(F.transform(parents, expand_parent))


def _find_unmatched_nodes(nodes: Column, other_nodes: Column) -> Column:
    """Return the multiset difference ``nodes - other_nodes`` by hash, sorting to avoid pairwise comparisons."""

    def to_sort_key(entry: Column, index: Column) -> Column:
        return F.struct(entry["node"]["hash"].alias("hash"), index.alias("place"))

    def get_unmatched_indices(run: Column) -> Column:
        # The other side's n nodes sort first and match the next n, so those from index 2n onward are unmatched.
        return F.filter(
            run, lambda _, index: run[F.shiftright(index, 1)]["place"] >= 0
        )["place"]

    def select_unmatched(sorted_keys: Column) -> Column:
        runs = split_array_before(
            sorted_keys,
            lambda index: sorted_keys[index]["hash"] != sorted_keys[index - 1]["hash"],
        )
        return F.transform(
            F.sort_array(F.flatten(F.transform(runs, get_unmatched_indices))),
            lambda index: nodes[index],
        )

    other_keys = F.transform(other_nodes, lambda entry: to_sort_key(entry, F.lit(-1)))
    return let(
        F.sort_array(F.concat(other_keys, F.transform(nodes, to_sort_key))),
        select_unmatched,
    )


def _merge_adjacent_spans(leaves: Column) -> Column:
    def end_offset(leaf: Column) -> Column:
        return leaf["start"] + leaf["node"]["chars"]

    def to_span(run: Column) -> Column:
        return F.struct(
            run[0]["start"].alias("start"),
            end_offset(F.element_at(run, -1)).alias("end"),
        )

    return F.transform(
        split_array_before(
            leaves, lambda i: leaves[i]["start"] != end_offset(leaves[i - 1])
        ),
        to_span,
    )
