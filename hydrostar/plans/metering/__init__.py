"""Jobs for meters, subscriber accounts and meter reading time series."""
