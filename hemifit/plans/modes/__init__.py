"""The five modes of an experiment, from prepared data to reports."""
