"""starmart: star-schema loading, data quality and reporting on Spark DataFrames.

The package turns a music service's activity log and song catalogue into a
checked star schema (songplays fact with user, song, artist and time
dimensions), and answers reporting questions over a film-rental model.
Every operation is a function from DataFrames to a DataFrame, planned by
Catalyst; the only actions are the writers and the final check report.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
