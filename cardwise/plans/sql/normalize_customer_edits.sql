SELECT edit_seq, ssn, field, new_value, accepted, reason FROM normalized_edits
