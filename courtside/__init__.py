"""courtside: college basketball statistics on Spark.

Raw scoreboard, box-score and live pages come in as tables of page text; the
package turns them into typed game, team and player tables, pairs each team
with its opponent, and aggregates season statistics per team and per player
over overlapping segments (all games, regular season, conference games).  A
streaming job watches live snapshots and raises one alert per game when a
lower-ranked team is likely to win.

Layout:
    functions/  column expressions (HTML cells, made-attempted pairs, labels, safe ratios)
    sources/    table readers, the page-text readers and the warehouse writer
    operators/  DataFrame-to-DataFrame operators (games, pages, box scores, season stats, live)
    plans/      runnable jobs over a folder of tables (reports, loads, the nightly refresh)
    streaming/  Structured Streaming jobs over live snapshots
"""

__version__ = "0.1.0"
