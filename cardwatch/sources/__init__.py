"""Readers and writers: deliveries, spreadsheets, JDBC, staging and the warehouse store."""
