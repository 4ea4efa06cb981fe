SELECT comment_ID, comment_post_ID, comment_author, comment_date_gmt, comment_content,
       comment_approved, comment_type, comment_parent
FROM comments WHERE comment_approved = 'trash'
