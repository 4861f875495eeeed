{{merged_loans}}
