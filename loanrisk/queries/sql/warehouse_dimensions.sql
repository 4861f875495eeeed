{{dimension_values}}
