"""The star layer: five dimensions and two facts built from the sources."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from ordermart.plans import dimensions as D
from ordermart.plans import facts as Fx
from ordermart.sources.tables import Sources


@dataclass(frozen=True)
class Star:
    d_date: DataFrame
    d_customer: DataFrame
    d_seller: DataFrame
    d_product: DataFrame
    d_payment_type: DataFrame
    f_order: DataFrame
    f_order_item: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "d_date": self.d_date,
            "d_customer": self.d_customer,
            "d_seller": self.d_seller,
            "d_product": self.d_product,
            "d_payment_type": self.d_payment_type,
            "f_order": self.f_order,
            "f_order_item": self.f_order_item,
        }

    @property
    def dimensions(self) -> Fx.Dimensions:
        return Fx.Dimensions(self.d_date, self.d_customer, self.d_seller, self.d_product, self.d_payment_type)


def build_dimensions(src: Sources) -> Fx.Dimensions:
    return Fx.Dimensions(
        d_date=D.dim_date(src.orders),
        d_customer=D.dim_customer(src.customers),
        d_seller=D.dim_seller(src.sellers),
        d_product=D.dim_product(src.products, src.translation),
        d_payment_type=D.dim_payment_type(src.payments),
    )


def star_from_dimensions(
    src: Sources, dims: Fx.Dimensions, stored: Callable[[DataFrame, str], DataFrame] = lambda df, name: df
) -> Star:
    """The star with both facts, the item fact built on the order fact.

    ``stored`` may write a fact, given with its name, and return it read back, which spares computing it again.
    """
    f_order = stored(Fx.fact_order(src, dims), "f_order")
    return Star(
        d_date=dims.d_date,
        d_customer=dims.d_customer,
        d_seller=dims.d_seller,
        d_product=dims.d_product,
        d_payment_type=dims.d_payment_type,
        f_order=f_order,
        f_order_item=stored(Fx.fact_order_item(src, dims, f_order), "f_order_item"),
    )


def build_star(src: Sources, dims: Fx.Dimensions | None = None) -> Star:
    """The whole star as lazy DataFrames over ``src``.

    Pass ``dims`` read back from storage to build the facts on fixed keys.
    """
    return star_from_dimensions(src, dims or build_dimensions(src))
