"""PySpark pipelines that turn raw retail sales, delivery and order files into profit and inventory tables."""
