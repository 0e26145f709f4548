"""The warehouse's jobs as functions from DataFrames to DataFrames.

codes      code lists parsed from the label file
places     staged airports, demographics and temperatures
star       staged arrivals, the fact and the dimensions
model      the Warehouse: every table of one build as a lazy plan
analyses   questions answered from the star schema
records    jobs on the raw arrival records
climate    temperature anomalies, trends and nearest stations
quality    checks and input profiles
warehouse  the batch run, incremental loads, CSV export and SQL views
"""
