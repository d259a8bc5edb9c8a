SELECT complaint_id, product, issue, resolution FROM stored_complaints
