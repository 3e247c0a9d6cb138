"""Private route analytics on Spark.

Learn which origin-to-destination routes are most travelled from location
reports randomised on the device for privacy: turn visit logs into trips,
count the true route distribution, randomise each trip's endpoints with
unary-encoding local differential privacy, validate incoming device reports,
recover the route distribution by distributed expectation-maximisation, and
rank and compare the routes with the truth.
"""

from routeprivacy.settings import Estimation, Noise

__all__ = ["Estimation", "Noise"]
