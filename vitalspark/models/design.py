"""Sparse design matrix encoding for models with categorical terms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Term:
    """A model term: a numeric column (``value``), or indicators for the levels of one or more ``factors``.

    A term with neither is the intercept. ``name`` has one ``{}`` placeholder per factor, filled in with the level.
    A numeric term named ``a:b`` is the interaction of the terms ``a`` and ``b``.
    """

    name: str
    value: str | None = None
    factors: tuple[str, ...] = ()

    @property
    def effect(self) -> str:
        """The name of the term as a whole."""
        return ":".join(self.factors) or self.name

    def contains(self, other: "Term") -> bool:
        """Return whether this term is ``other`` or an interaction that includes it."""
        return set(self.effect.split(":")) >= set(other.effect.split(":"))


INTERCEPT = Term("intercept")


def _cell_key(term: Term) -> Column:
    """Serialize a row's levels of the term's factors as a single-line JSON key."""
    return F.to_json(F.struct(*term.factors))


@dataclass(frozen=True)
class Design:
    """A design matrix layout with one slot (column index) per numeric term and observed combination of factor levels.

    Each row populates one slot per term. Numeric values are mean-centred to keep the
    cross-products well conditioned.
    """

    terms: Sequence[Term]
    cells: Mapping[Term, dict[str, tuple]]
    centres: Mapping[str, float]

    @classmethod
    def of(cls, df: DataFrame, terms: Sequence[Term]) -> "Design":
        """Collect the level combinations and means in one pass over ``df``. A term's first factor varies fastest."""
        stats = df.agg(
            *(
                (
                    F.avg(term.value)
                    if term.value
                    else F.collect_set(
                        F.struct(_cell_key(term), F.struct(*term.factors))
                    )
                )
                for term in terms
            )
        ).first()
        cells = {
            term: (
                dict(sorted(term_cells, key=lambda cell: cell[1][::-1]))
                if term.factors
                else {"": ()}
            )
            for term, term_cells in zip(terms, stats, strict=True)
        }
        return cls(
            terms,
            cells,
            {
                term.value: mean
                for term, mean in zip(terms, stats, strict=True)
                if term.value
            },
        )

    @property
    def width(self) -> int:
        """The number of slots."""
        return sum(map(len, self.cells.values()))

    def offset(self, term: Term) -> int:
        """Return the first slot of a term."""
        return sum(
            len(self.cells[preceding])
            for preceding in self.terms[: self.terms.index(term)]
        )

    def slots(self, term: Term) -> dict[int, tuple]:
        """Map each slot of a term to its factor levels."""
        return dict(enumerate(self.cells[term].values(), self.offset(term)))

    def row(self) -> Column:
        """Encode a row as a sparse array of ``(slot, value)`` structs."""
        entries = []
        for term in self.terms:
            keys = F.split(F.lit("\n".join(self.cells[term])), "\n")
            index = (
                F.array_position(keys, _cell_key(term)) - 1
                if term.factors
                else F.lit(0)
            )
            value = (
                F.col(term.value) - self.centres[term.value]
                if term.value
                else F.lit(1.0)
            )
            entries.append(
                F.struct(
                    (index + self.offset(term)).cast("int").alias("slot"),
                    value.alias("value"),
                )
            )
        return F.array(*entries)
