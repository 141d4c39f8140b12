"""Revenue forecasts: better than repeating last week, and blind to what came after."""
from tillpoint.plans import jobs


def test_writes_errors_of_earlier_periods(spark, data_dir, tmp_path):
    jobs.provider_revenue_forecast(spark, f"{data_dir}/sf0.01", out_dir=str(tmp_path))
    errors = spark.read.parquet(str(next((tmp_path / "provider_forecast_errors").glob("v*"))))
    assert errors.select("first_day").distinct().count() == 3 and errors.count() == 21
