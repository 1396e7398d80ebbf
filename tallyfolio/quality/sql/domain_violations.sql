-- The values of the text dump that don't fit their column.
SELECT table_name, line_no, column_name, raw_value, problem FROM ${dump_values} WHERE problem IS NOT NULL
