from helpers import compare, compare_odd, duck, sf_small, spark

__all__ = ["compare", "compare_odd", "duck", "sf_small", "spark"]
