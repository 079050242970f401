SELECT file_id, user_pathr, timeline FROM delivered_lines WHERE line_no > 1
