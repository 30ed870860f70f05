"""touchline: a Spark-native pipeline that turns raw competition files into a
checked star schema and the measures built on it."""
