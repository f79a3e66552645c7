"""Named jobs for the command line: each maps to a function ``(spark, folder, **params)``."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from clickpulse.plans import (
    access, actions, ads, audience, baskets, kv, orders, paths, profiles, propensity, recommendations, reconciliation, search, shop_log,
    videos, words)
from clickpulse.streaming import jobs as streams
from clickpulse.streaming import screening, viewing

_MODULES = (actions, baskets, orders, search, shop_log, paths, ads, access, words, profiles, videos, audience, recommendations, reconciliation, kv,
            propensity, streams, screening, viewing)

#: Job name -> function of ``(spark, folder, **params)`` returning a DataFrame.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(module, name)
    for module in _MODULES
    for name in getattr(module, "__all__", None) or [
        n for n, f in vars(module).items()
        if callable(f) and not n.startswith("_") and getattr(f, "__module__", "") == module.__name__
        and f.__code__.co_varnames[:2] == ("spark", "folder")
        and str(f.__annotations__.get("return")) in ("DataFrame", str(DataFrame))]
}
