"""ordercast: weekly demand forecasting for e-commerce order lines on Apache Spark.

The package turns raw order-line exports into weekly demand series per category (or any
other key), cleans and profiles them, scales and smooths them, fits trend, additive,
convolutional and recurrent models to many series in parallel, and scores and ranks the
forecasts.  Every operator is a ``DataFrame -> DataFrame`` function (or a ``Column``
builder) so that the same code serves three categories or a million store-product pairs.

Sub-packages:

* ``sources``   reading tables, decoding uploaded workbooks, fingerprints and sinks
* ``functions`` column builders: week arithmetic, lenient date parsing, metrics, rounding
* ``operators`` cleaning, profiling, weekly series, quantiles, scaling, windows, ranking,
  stored-result maintenance and scoring
* ``models``    forecasters fitted per series with ``applyInPandas``
* ``plans``     end-to-end jobs composed from the operators
* ``streaming`` Structured Streaming jobs over arriving order lines
"""

from ordercast.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
